"""Ad log parsing, the click-through report, ratios and rankings on built inputs."""

from __future__ import annotations

import pytest
from pyspark.errors import PythonException, SparkRuntimeException
from pyspark.sql import functions as F

from adtally.functions.ratio import click_ratio, percent_text
from adtally.operators import ads

from helpers import canon, lines_df

# A small report to rebuild a log from: (area_id, day, pv, click, click_ratio).
GOLDEN = [
    ("11", "20171224", 8, 2, "25.00%"), ("11", "20171225", 11, 2, "18.18%"),
    ("11", "20171226", 4, 1, "25.00%"), ("11", "20171227", 8, 2, "25.00%"),
    ("11", "20171228", 5, 1, "20.00%"), ("12", "20171224", 5, 0, "0.00%"),
    ("12", "20171225", 8, 1, "12.50%"), ("12", "20171226", 7, 0, "0.00%"),
    ("12", "20171227", 7, 0, "0.00%"), ("12", "20171228", 3, 0, "0.00%"),
    ("31", "20171224", 3, 0, "0.00%"), ("31", "20171225", 6, 0, "0.00%"),
    ("31", "20171226", 4, 0, "0.00%"), ("31", "20171227", 5, 0, "0.00%"),
    ("31", "20171228", 2, 0, "0.00%"),
]
# Impressions per day of that log, highest first.
GOLDEN_RANKING = [("20171225", 25), ("20171227", 20), ("20171224", 16), ("20171226", 15),
                  ("20171228", 10)]


def golden_lines() -> list[str]:
    """Log lines whose report is GOLDEN; user names are made up and repeat."""
    out = []
    for area, day, pv, click, _ in GOLDEN:
        for i in range(pv):
            out.append(f"{area}\tuser{i % 4}\t1\t{day}")
        for i in range(click):
            out.append(f"{area}\tuser{i % 3}\t2\t{day}")
    return out


def test_golden_report(spark):
    events = ads.parse_log(lines_df(spark, golden_lines()), keep=[])
    got = ads.ctr_report(events).collect()
    assert canon(got) == canon(GOLDEN)


def test_golden_ranking_order(spark):
    events = ads.parse_log(lines_df(spark, golden_lines()), keep=[])
    got = [tuple(r) for r in ads.rank_days(ads.pv_by_day(events)).collect()]
    assert got == GOLDEN_RANKING
    asc = [tuple(r) for r in ads.rank_days(ads.pv_by_day(events), ascending=True).collect()]
    assert asc == GOLDEN_RANKING[::-1]


EDGE_LINES = [
    "7\tu\t1\t20240105\textra",   # extra field ignored
    '7\t"u\t1\t20240105',          # quote is an ordinary character
    "\tu\t1\t20240105",            # empty area kept
    "7\tu\t3\t20240105",           # odd type is a click
    "7\tu\t01\t20240105",
    "7\tu\t\t20240105",
    "7\tu\t 1\t20240105",
    "7\tu\t1\t2024-01-05",         # hyphenated day stays whole
    "7\tu\t1\t20240105\r",         # one trailing CR dropped
    "7\tu\t2",                     # too few fields
    "7\tu\t1\t",                   # empty day
    "7\tu\t1\t\textra",            # empty day with a fifth field
    "",                            # empty line
    "   ",                         # blank line
]


def test_parse_edge_lines(spark):
    df = lines_df(spark, EDGE_LINES)
    events = ads.parse_log(df, on_malformed="drop", keep=["offset"]).orderBy("offset").collect()
    got = [(r.offset, r.area_id, r.user_id, r.view_type, r.day) for r in events]
    assert got == [
        (0, "7", "u", "1", "20240105"), (1, "7", '"u', "1", "20240105"),
        (2, "", "u", "1", "20240105"), (3, "7", "u", "3", "20240105"),
        (4, "7", "u", "01", "20240105"), (5, "7", "u", "", "20240105"),
        (6, "7", "u", " 1", "20240105"), (7, "7", "u", "1", "2024-01-05"),
        (8, "7", "u", "1", "20240105"),
    ]
    bad = ads.quarantine(df, keep=["offset"]).orderBy("offset").collect()
    assert [(r.offset, r.reason) for r in bad] == [
        (9, "too_few_fields"), (10, "empty_day"), (11, "empty_day"), (12, "too_few_fields"),
        (13, "too_few_fields")]


def test_parse_strict_fails_on_malformed(spark):
    df = lines_df(spark, ["7\tu\t1\t20240105", "7\tu\t2"])
    with pytest.raises((SparkRuntimeException, PythonException, Exception), match="malformed"):
        ads.parse_log(df, on_malformed="fail").select("area_id").collect()


def test_parse_bad_mode(spark):
    with pytest.raises(ValueError):
        ads.parse_log(lines_df(spark, ["a"]), on_malformed="skip")


def test_click_is_anything_but_one(spark):
    events = ads.parse_log(lines_df(spark, EDGE_LINES), on_malformed="drop", keep=[])
    counts = {(r.area_id, r.day): (r.pv, r.click) for r in ads.area_day_counts(events).collect()}
    assert counts[("7", "20240105")] == (3, 4)
    assert counts[("", "20240105")] == (1, 0)
    assert counts[("7", "2024-01-05")] == (1, 0)


def test_null_type_is_click(spark):
    df = spark.createDataFrame([("a", "d", None), ("a", "d", "1")],
                               "area_id string, day string, view_type string")
    row = ads.area_day_counts(df).collect()[0]
    assert (row.pv, row.click) == (1, 1)


def test_hyphens_never_merge_groups(spark):
    df = lines_df(spark, ["a-b\tu\t1\tc", "a\tu\t1\tb-c"])
    got = canon(ads.area_day_counts(ads.parse_log(df, keep=[])).collect())
    assert got == canon([("a-b", "c", 1, 0), ("a", "b-c", 1, 0)])


@pytest.mark.parametrize("click,pv,text", [
    (1, 0, "Infinity%"), (1, 3, "33.33%"), (1, 32, "3.13%"), (23, 160, "14.37%"),
    (201, 20000, "1.01%"), (12, 1, "1200.00%"), (0, 5, "0.00%"), (123456, 1, "12345600.00%"),
])
def test_ratio_text(spark, click, pv, text):
    df = spark.createDataFrame([(click, pv)], "click long, pv long")
    row = df.select(click_ratio(F.col("click"), F.col("pv")).alias("r"),
                    percent_text(click_ratio(F.col("click"), F.col("pv"))).alias("t")).first()
    assert row.t == text
    if pv == 0:
        assert row.r == float("inf")
    else:
        assert row.r == click / pv * 100


def test_ratio_text_matches_decimal_rounding(spark, duck_small):
    """Formatting agrees with rounding the shortest decimal half up, over many pairs."""
    pairs = spark.range(1, 400).select(F.col("id").alias("pv")).crossJoin(
        spark.range(0, 120).select(F.col("id").alias("click")))
    got = {(r.click, r.pv): r.t for r in pairs.select(
        "click", "pv", percent_text(click_ratio(F.col("click"), F.col("pv"))).alias("t")).collect()}
    want = duck_small.sql("""
        SELECT c.click, p.pv,
               CAST(round(CAST(CAST(c.click::DOUBLE / p.pv * 100 AS VARCHAR) AS DECIMAL(38, 20)), 2)
                    AS VARCHAR) || '%' AS t
        FROM range(1, 400) p(pv), range(0, 120) c(click)""").fetchall()
    assert all(got[(c, p)] == t for c, p, t in want)


def test_laws_on_table(spark, small_dir):
    from adtally.plans import ad_reports
    lines = ad_reports.ad_lines(spark, small_dir)
    events = ad_reports.ad_events(spark, small_dir)
    n_valid, n_bad, n_all = events.count(), ads.quarantine(lines).count(), lines.count()
    assert n_valid + n_bad == n_all
    totals = ads.area_day_counts(events).agg(F.sum("pv"), F.sum("click")).first()
    assert totals[0] + totals[1] == n_valid
    by_day = {r.day: r.pv for r in ads.pv_by_day(events).collect()}
    area_sum = {r.day: r.pv for r in ads.area_day_counts(events).groupBy("day")
                .agg(F.sum("pv").alias("pv")).filter("pv > 0").collect()}
    assert by_day == area_sum


def test_result_does_not_depend_on_partitioning(spark, small_dir):
    from adtally.plans import ad_reports
    events = ad_reports.ad_events(spark, small_dir)
    a = ads.ctr_report(events).collect()
    b = ads.ctr_report(events.repartition(13)).collect()
    assert canon(a) == canon(b)


def test_report_plan_is_one_shuffle_without_python(spark, small_dir):
    from adtally.plans import ad_reports
    plan = ad_reports.area_day_ctr(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "PartialAggregation" in plan or "partial_count" in plan


def test_scan_prunes_columns(spark, small_dir):
    from adtally.plans import ad_reports
    plan = ad_reports.pv_by_day(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<line:string>" in plan


def test_daily_filter_and_dense_rank(spark):
    rows = [("20240101", 5), ("20240102", 7), ("20240103", 5), ("20240104", 1)]
    counts = spark.createDataFrame(rows, "day string, pv long")
    got = {r.day: r.rank for r in ads.pv_rank_dense(counts).collect()}
    assert got == {"20240102": 1, "20240101": 2, "20240103": 2, "20240104": 3}


def test_day_over_day_calendar(spark):
    lines = ["a\tu\t1\t20240229", "a\tu\t1\t20240229", "a\tu\t2\t20240301", "a\tu\t1\t20240303",
             "a\tu\t1\t2024-03-04", "a\tu\t1\t20240230"]
    got = {(r.day): (r.prev_pv, r.prev_click, r.pv_change) for r in
           ads.ctr_day_over_day(ads.parse_log(lines_df(spark, lines), keep=[])).collect()}
    assert got["20240301"] == (2, 0, -2)
    assert got["20240229"] == (0, 0, 2)
    assert got["20240303"] == (0, 0, 1)
    assert got["2024-03-04"] == (None, None, None)
    assert got["20240230"] == (None, None, None)


def test_duplicate_lines_cross_blocks(spark):
    """Adjacent repeats are found across the offset blocks a file is cut into."""
    rows = [("f", 0, "x"), ("f", 5, "x"), ("f", 10, "y"), ("f", 15, "y"), ("f", 20, "x"),
            ("g", 0, "x"), ("g", 3, "x")]
    df = spark.createDataFrame(rows, "src_file string, offset long, line string")
    for block in (1, 4, 7, 1 << 26):
        got = {r.src_file: (r.n_lines, r.n_distinct, r.n_adjacent_repeats)
               for r in ads.duplicate_lines_by_file(df, block=block).collect()}
        assert got == {"f": (5, 2, 2), "g": (2, 1, 1)}, block


def test_user_retention(spark):
    lines = ["a\tu1\t1\t20240101", "a\tu1\t2\t20240102", "a\tu1\t1\t20240108",
             "a\tu2\t1\t20240101", "a\tu3\t1\t20240102", "a\tu3\t1\t20240103",
             "a\tu4\t1\t2024-01-01"]
    got = canon(ads.user_retention(ads.parse_log(lines_df(spark, lines), keep=[])).collect())
    assert got == canon([("20240101", 2, 1, 1), ("20240102", 1, 1, 0)])
