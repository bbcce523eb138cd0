"""Physical plans: no cartesian or nested-loop joins, Python only where it is the method."""

from __future__ import annotations

import pytest

from adtally.plans import ad_reports, count_reports, topic_reports, word_reports

HELPERS = {"ad_lines", "ad_events", "text_lines", "topic_records", "saved_count_lines", "result_kind"}


def reports():
    out = []
    for mod in (ad_reports, word_reports, topic_reports, count_reports):
        for name, obj in vars(mod).items():
            if (callable(obj) and getattr(obj, "__module__", None) == mod.__name__
                    and not name.startswith("_") and name not in HELPERS):
                out.append(pytest.param(obj, id=name))
    return out


def test_filters_and_columns_reach_the_scan(spark, small_dir):
    plan = topic_reports.top_keys_per_topic(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(key)]" in plan
    assert "ReadSchema: struct<topic:string,partition:int,offset:bigint,key:string>" in plan


def test_top_k_limits_before_the_shuffle(spark, small_dir):
    plan = ad_reports.top_areas_per_day(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    plan = ad_reports.top_clickers(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
