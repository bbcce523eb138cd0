"""Approximate queries stay within their stated error of the exact answers."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from adtally.operators import ads, topics
from adtally.plans import ad_reports, topic_reports, word_reports

SCALES = ["sf0.001", "sf0.01"]


@pytest.mark.parametrize("scale", SCALES)
def test_uv_estimate(spark, data_root, scale):
    d = os.path.join(data_root, scale)
    exact = {(r.area_id, r.day): r.uv for r in ad_reports.area_day_uv(spark, d).collect()}
    est = {(r.area_id, r.day): r.uv_est for r in ad_reports.area_day_uv_approx(spark, d).collect()}
    assert exact.keys() == est.keys()
    assert all(abs(est[k] - v) <= max(1, 0.03 * v) for k, v in exact.items())


def test_ctr_quantiles_rank_error(spark, small_dir):
    counts = ads.area_day_counts(ad_reports.ad_events(spark, small_dir)).filter("pv > 0")
    ratios = np.sort(np.array([r.click / r.pv * 100 for r in counts.collect()]))
    row = ad_reports.ctr_quantiles_approx(spark, small_dir).first()
    n = len(ratios)
    assert row.n_groups == n
    for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        lo, hi = np.searchsorted(ratios, v, "left") + 1, np.searchsorted(ratios, v, "right")
        assert lo - 0.01 * n <= q * n + 1 and hi + 0.01 * n >= q * n - 1


def test_delay_quantiles_rank_error(spark, small_dir):
    delays = topics.delivery_delays(topic_reports.topic_records(spark, small_dir))
    by_topic = {}
    for r in delays.collect():
        by_topic.setdefault(r.topic, []).append(r.delay_ms)
    for r in topic_reports.delivery_delay_quantiles(spark, small_dir).collect():
        xs = np.sort(np.array(by_topic[r.topic]))
        n = len(xs)
        for q, v in ((0.5, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)):
            lo, hi = np.searchsorted(xs, v, "left") + 1, np.searchsorted(xs, v, "right")
            assert lo - 0.01 * n <= q * n + 1 and hi + 0.01 * n >= q * n - 1


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_keys_estimate(spark, data_root, scale):
    d = os.path.join(data_root, scale)
    recs = topic_reports.topic_records(spark, d).filter(F.col("key").isNotNull())
    exact = {(r.topic, r.day): r.n for r in recs.groupBy(
        "topic", topics.utc_date(F.col("timestamp")).alias("day")).agg(
        F.count_distinct("key").alias("n")).collect()}
    est = {(r.topic, r.day): r.n_keys_est for r in topic_reports.distinct_keys_approx(spark, d).collect()}
    assert exact.keys() == est.keys()
    assert all(abs(est[k] - v) <= 0.03 * v for k, v in exact.items())


def test_heavy_words_bounds(spark, small_dir):
    counts = {r.word: r.cnt for r in word_reports.word_count(spark, small_dir).collect()}
    n = sum(counts.values())
    got = {r.word: r.est_cnt for r in word_reports.heavy_words_approx(spark, small_dir).collect()}
    for w, c in counts.items():
        if c >= 0.001 * n:
            assert w in got
        if c < 0.0009 * n:
            assert w not in got
    assert all(abs(got[w] - counts[w]) <= 0.0001 * n for w in got)
