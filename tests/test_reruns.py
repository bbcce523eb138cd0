"""Jobs run again, and inputs with unusual paths or line ends."""

from __future__ import annotations

import os

import pytest

from adtally.functions.distinct import approx_distinct
from adtally.operators import ads
from adtally.plans import jobs
from adtally.sources.paths import PathConflictError
from adtally.sources.sinks import write_tsv


def write(path: str, content: str) -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as file:
        file.write(content)
    return path


def test_output_inside_a_glob_match_is_refused_and_the_input_survives(spark, tmp):
    source = write(f"{tmp}/books/a/x.txt", "one two\n")
    with pytest.raises(PathConflictError):
        jobs.word_count_job(spark, [f"{tmp}/books/*"], f"{tmp}/books/a")
    assert os.path.exists(source)


def test_ranking_refuses_one_folder_for_both_stages(spark, tmp):
    events = ads.parse_log(spark.createDataFrame([("1\tu\t1\t20240301",)], "line string"))
    with pytest.raises(PathConflictError):
        jobs.daily_ranking_job(events, f"{tmp}/same", f"{tmp}/same", mode="overwrite")


def test_carriage_returns_stay_inside_days_and_words(spark, tmp):
    events = ads.parse_log(spark.createDataFrame([("1\tu\t1\t20240301\r\r",)], "line string"))
    jobs.daily_ranking_job(events, f"{tmp}/counts", f"{tmp}/ranked")
    assert [(r.day, r.pv) for r in jobs.read_ranked(spark, f"{tmp}/ranked").collect()] == [("20240301\r", 1)]
    jobs.word_count_space_job(spark, [write(f"{tmp}/in/x.txt", "a\rb c\n")], f"{tmp}/words")
    lines = spark.read.option("lineSep", "\n").text(f"{tmp}/words").collect()
    assert sorted(r.value for r in lines) == ["(a\rb,1)", "(c,1)"]


def test_daily_rerun_without_events_empties_that_day_only(spark, tmp):
    lines = [("1\tu\t1\t20240315",), ("1\tu\t1\t20240314",)]
    events = ads.parse_log(spark.createDataFrame(lines, "line string"))
    for run_date in ("2024-03-15", "2024-03-16"):
        jobs.daily_report_job(events, f"{tmp}/daily", run_date)
    jobs.daily_report_job(events.where("day <> '20240315'"), f"{tmp}/daily", "2024-03-16")
    assert [r.day for r in jobs.read_day_partitions(spark, f"{tmp}/daily").collect()] == ["20240314"]


def test_report_on_a_wholly_malformed_log_counts_its_lines(spark, tmp):
    source = write(f"{tmp}/in/x.txt", "bad\nworse\n")
    seen = jobs.ctr_report_job(spark, [source], f"{tmp}/out", on_malformed="drop")
    assert (seen["valid_lines"], seen["malformed_lines"]) == (0, 2)


def test_empty_text_is_a_distinct_value(spark):
    rows = spark.createDataFrame([("",), ("a",), (None,)], "k string")
    assert rows.agg(approx_distinct("k").alias("n")).first().n == 2


def test_one_file_is_in_order_without_partition_coalescing(spark, tmp):
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    try:
        write_tsv(spark.range(5000).repartition(7), f"{tmp}/out", order_by=["id"], single_file=True)
    finally:
        spark.conf.unset(setting)
    [part] = [f for f in os.listdir(f"{tmp}/out") if f.startswith("part-")]
    with open(f"{tmp}/out/{part}") as lines:
        assert [int(x) for x in lines] == list(range(5000))


def test_corrected_file_replaces_its_first_version(spark, tmp):
    table, bad = f"{tmp}/events", f"{tmp}/bad"

    def load(rows, **how):
        jobs.ingest_ad_log(spark.createDataFrame(rows, "src_file string, offset long, line string"), table, bad, **how)

    def state():
        return (sorted((r.src_file[-6:-4], r.offset, r.area_id, r.day)
                       for r in jobs.read_event_table(spark, table).collect()),
                sorted((r.src_file[-6:-4], r.offset, r.line) for r in jobs.read_quarantine(spark, bad).collect()))

    first, other = "logs/ad_data_20240301.txt", "logs/ad_data_20240302.txt"
    load([(first, 0, "1\tu\t1\t20240301"), (first, 20, "broken"), (first, 30, "3\tu\t1\t20240229"),
          (other, 0, "4\tu\t1\t20240301"), (other, 20, "bad")])
    corrected = [(first, 0, "9\tu\t1\t20240301"), (first, 20, "2\tu\t1\t20240301")]
    for _ in range(2):
        load(corrected)
        assert state() == ([("01", 0, "9", "20240301"), ("01", 20, "2", "20240301"), ("02", 0, "4", "20240301")],
                           [("02", 20, "bad")])
    load([(first, 0, "broken now")], whole_files=False)
    assert state() == ([("01", 20, "2", "20240301"), ("02", 0, "4", "20240301")],
                       [("01", 0, "broken now"), ("02", 20, "bad")])
