"""File jobs and sinks: raw bytes, order, save modes, path checks, SequenceFiles."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from adtally.plans import jobs
from adtally.sources.paths import PathConflictError, check_output
from adtally.sources.sinks import (read_sequence_file, write_sequence_file, write_tsv,
                                   write_tuples)
from adtally.sources.text import read_counts, read_lines

from test_ads import GOLDEN, GOLDEN_RANKING, golden_lines


def part_text(path: str) -> str:
    return "".join(open(f, encoding="utf-8").read() for f in sorted(glob.glob(f"{path}/part-*")))


def write_log(folder: str, name: str, lines: list[str], newline: str = "\n") -> str:
    os.makedirs(folder, exist_ok=True)
    p = os.path.join(folder, name)
    with open(p, "w", encoding="utf-8", newline="") as fh:
        fh.write(newline.join(lines) + newline)
    return p


def test_tsv_is_raw(spark, tmp):
    df = spark.createDataFrame([(' a"b', None, 3, "x,y")], "a string, b string, c long, d string")
    out = os.path.join(tmp, "out")
    write_tsv(df, out)
    assert part_text(out) == ' a"b\t\t3\tx,y\n'
    with pytest.raises(Exception):
        write_tsv(df, out)
    write_tsv(df, out, mode="overwrite")


def test_tuples_keep_raw_words(spark, tmp):
    df = spark.createDataFrame([("", 12), ("a\tb", 1), ("x,y", 2)], "word string, cnt long")
    out = os.path.join(tmp, "t")
    write_tuples(df, out)
    assert sorted(part_text(out).splitlines()) == sorted(["(,12)", "(a\tb,1)", "(x,y,2)"])


def test_report_job_on_log_folder(spark, tmp):
    logs = os.path.join(tmp, "logs")
    write_log(logs, "ad_data_20171224.txt", golden_lines()[:40], newline="\r\n")
    write_log(logs, "ad_data_20171225.txt", golden_lines()[40:])
    write_log(logs, "_SUCCESS", ["ignored\tline"])
    out = os.path.join(tmp, "report")
    seen = jobs.ctr_report_job(spark, [logs], out, key_ordered=True)
    assert seen["malformed_lines"] == 0 and seen["valid_lines"] == len(golden_lines())
    lines = part_text(out).splitlines()
    assert lines == ["\t".join(str(x) for x in row) for row in GOLDEN]


def test_report_job_counts_or_fails_on_bad_lines(spark, tmp):
    logs = os.path.join(tmp, "logs")
    write_log(logs, "ad_data_20240105.txt", ["7\tu\t1\t20240105", "7\tu\t2", ""])
    with pytest.raises(Exception, match="malformed"):
        jobs.ctr_report_job(spark, [logs], os.path.join(tmp, "strict"))
    seen = jobs.ctr_report_job(spark, [logs], os.path.join(tmp, "lenient"), on_malformed="drop")
    assert seen["malformed_lines"] == 2


def test_glob_filter(spark, tmp):
    logs = os.path.join(tmp, "logs")
    write_log(logs, "ad_data_20240105.txt", ["7\tu\t1\t20240105"])
    write_log(logs, "user_core.txt", ["u\t30\tmale\t50"])
    assert read_lines(spark, logs).count() == 2
    assert read_lines(spark, logs, glob="ad_data_*.txt").count() == 1


def test_refuses_output_inside_input(spark, tmp):
    logs = os.path.join(tmp, "logs")
    write_log(logs, "ad_data_20240105.txt", ["7\tu\t1\t20240105"])
    with pytest.raises(PathConflictError):
        jobs.word_count_job(spark, [logs], logs)
    with pytest.raises(PathConflictError):
        jobs.word_count_job(spark, [logs], os.path.join(logs, "out"))
    with pytest.raises(PathConflictError):
        check_output(spark, [logs], tmp)
    with pytest.raises(FileNotFoundError):
        jobs.word_count_job(spark, [os.path.join(tmp, "missing")], os.path.join(tmp, "o"))
    assert os.path.exists(os.path.join(logs, "ad_data_20240105.txt"))


def test_word_count_job_replaces_output(spark, tmp):
    a, b = os.path.join(tmp, "a"), os.path.join(tmp, "b")
    write_log(a, "x.txt", ["old words here"])
    write_log(b, "y.txt", ["b a", "a"])
    out = os.path.join(tmp, "out")
    jobs.word_count_job(spark, [a], out)
    jobs.word_count_job(spark, [b], out)
    text = part_text(out)
    assert sorted(text.splitlines()) == ["a\t2", "b\t1"]
    for f in glob.glob(f"{out}/part-*"):
        words = [ln.split("\t")[0] for ln in open(f).read().splitlines()]
        assert words == sorted(words)


def test_ranking_job_two_stages(spark, tmp):
    from adtally.operators import ads
    from helpers import lines_df
    events = ads.parse_log(lines_df(spark, golden_lines()), keep=[])
    counts, ranked = os.path.join(tmp, "counts"), os.path.join(tmp, "ranked")
    jobs.daily_ranking_job(events, counts, ranked)
    assert len(glob.glob(f"{ranked}/part-*")) == 1
    assert part_text(ranked).splitlines() == [f"{d}\t{n}" for d, n in GOLDEN_RANKING]
    back = jobs.read_ranked(spark, ranked).orderBy("pos").collect()
    assert [(r.day, r.pv, r.pos) for r in back] == [
        (d, n, i + 1) for i, (d, n) in enumerate(GOLDEN_RANKING)]


def test_read_counts_strict_and_lenient(spark, tmp):
    # Made-up saved count lines, good and bad.
    p = write_log(os.path.join(tmp, "c"), "part-r-00000",
                  ["20240101\t5", "20240102\t12a", "x\t+7", "y\t-4", "z\t3000000000", "w\t 17",
                   "v\t1e3", "notab", "u\t99999999999999999999", "t\t\t9"])
    lenient = {(r.name, r.cnt) for r in read_counts(spark, p, on_invalid="drop").collect()}
    assert lenient == {("20240101", 5), ("x", 7), ("y", -4), ("z", 3000000000)}
    from pyspark.sql import Observation
    from adtally.sources.text import parse_saved_counts
    seen = Observation("counts")
    parse_saved_counts(read_lines(spark, p), on_invalid="drop", observation=seen).collect()
    assert seen.get == {"invalid_lines": 6, "valid_lines": 4}
    # A count followed by a line break is not a count, though a cast would trim it.
    odd = spark.createDataFrame([("s\t12\r\r",), ("s\t12\n",), ("s\t12\r",)], "line string")
    assert [r.cnt for r in parse_saved_counts(odd, on_invalid="drop").collect()] == [12]
    with pytest.raises(Exception, match="invalid saved count"):
        read_counts(spark, p, on_invalid="fail").collect()


def test_single_file_keeps_global_order(spark, tmp):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).cast("string").alias("k"))
    out = os.path.join(tmp, "ordered")
    write_tsv(df.repartition(8), out, order_by=["k"], single_file=True)
    lines = part_text(out).splitlines()
    assert len(glob.glob(f"{out}/part-*")) == 1
    assert lines == sorted(lines) and len(lines) == 5000


def test_line_positions_across_splits(spark, tmp):
    p = write_log(tmp, "big.txt", [f"line-{i:06d}" for i in range(20000)])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        got = jobs.read_ordered_lines(spark, p).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted((r.pos, r.line) for r in got) == [(i + 1, f"line-{i:06d}") for i in range(20000)]


def test_sequence_file_round_trip(spark, tmp):
    rows = [(0, "zero"), (1, ""), (1, "again"), (-5, "ünï\tcode"), (None, "x"), (2 ** 31, "big"),
            (3, None), (7, "y" * 50000)]
    df = spark.createDataFrame(rows, "key long, value string")
    out = os.path.join(tmp, "seq")
    rejected = {(r.key, r.reason) for r in write_sequence_file(df, out).collect()}
    assert rejected == {(None, "null_key"), (2 ** 31, "key_out_of_int_range"), (3, "null_value")}
    back = sorted((r.key, r.value) for r in read_sequence_file(spark, out).collect())
    assert back == sorted([(0, "zero"), (1, ""), (1, "again"), (-5, "ünï\tcode"), (7, "y" * 50000)])
    header = open(sorted(glob.glob(f"{out}/part-*"))[0], "rb").read(120)
    assert header.startswith(b"SEQ")
    assert b"org.apache.hadoop.io.IntWritable" in header and b"org.apache.hadoop.io.Text" in header
    assert spark.read.text(out).schema  # the folder holds ordinary part files


def test_daily_partition_replaced_on_rerun(spark, tmp):
    from adtally.operators import ads
    from helpers import lines_df
    root = os.path.join(tmp, "daily")
    v1 = ads.parse_log(lines_df(spark, ["1\tu\t1\t20240315", "1\tu\t1\t20240314"]), keep=[])
    v2 = ads.parse_log(lines_df(spark, ["1\tu\t2\t20240315", "1\tu\t1\t20240314"]), keep=[])
    assert jobs.daily_report_job(v1, root, "2024-03-15") == "20240314"
    assert jobs.daily_report_job(v1, root, "2024-03-16") == "20240315"
    jobs.daily_report_job(v2, root, "2024-03-16")
    got = sorted(tuple(r) for r in jobs.read_day_partitions(spark, root).collect())
    assert got == [("1", "20240314", 1, 0, "0.00%"), ("1", "20240315", 0, 1, "Infinity%")]
    assert dict(jobs.read_day_partitions(spark, root).dtypes)["day"] == "string"


def test_restate_touches_only_affected_days(spark, tmp):
    from helpers import lines_df
    root = os.path.join(tmp, "restate")
    old = lines_df(spark, ["1\tu\t1\t20240313"], src_file="logs/ad_data_20240313.txt")
    jobs.restate_job(old, root, "2024-03-14")
    lines = lines_df(spark, ["1\tu\t1\t20240314", "1\tu\t1\t20240313", "2\tu\t2\t20240315"],
                     src_file="logs/ad_data_20240315.txt").unionByName(
        lines_df(spark, ["1\tu\t1\t20240313", "9\tu\t1\t20240310"], src_file="logs/ad_data_20240313.txt"))
    affected = {r.day for r in jobs.restate_job(lines, root, "2024-03-16").collect()}
    assert affected == {"20240313", "20240314", "20240315"}
    got = sorted(tuple(r) for r in jobs.read_day_partitions(spark, root).collect())
    assert got == [("1", "20240313", 2, 0, "0.00%"), ("1", "20240314", 1, 0, "0.00%"),
                   ("2", "20240315", 0, 1, "Infinity%")]


def test_ingest_reload_never_doubles(spark, tmp):
    from helpers import lines_df
    table, bad = os.path.join(tmp, "events"), os.path.join(tmp, "bad")
    a = lines_df(spark, ["1\tu\t1\t20240301", "1\tu\t1\t20240301", "x"], src_file="f/ad_data_20240301.txt")
    b = lines_df(spark, ["2\tv\t2\t20240229"], src_file="f/ad_data_20240302.txt")
    jobs.ingest_ad_log(a, table, bad)
    jobs.ingest_ad_log(a.unionByName(b), table, bad)
    jobs.ingest_ad_log(a, table, bad)
    got = sorted(tuple(r) for r in jobs.read_event_table(spark, table).collect())
    assert got == [("f/ad_data_20240301.txt", 0, "1", "u", "1", "20240301", True),
                   ("f/ad_data_20240301.txt", 1, "1", "u", "1", "20240301", True),
                   ("f/ad_data_20240302.txt", 0, "2", "v", "2", "20240229", False)]
    assert spark.read.parquet(bad).count() == 1


def test_restate_from_table_prunes_days(spark, tmp):
    from helpers import lines_df
    table, bad, report = (os.path.join(tmp, p) for p in ("events", "bad", "report"))
    old = lines_df(spark, ["1\tu\t1\t20240313", "1\tu\t2\t20240312"], src_file="logs/ad_data_20240313.txt")
    jobs.ingest_ad_log(old, table, bad)
    new = lines_df(spark, ["1\tu\t1\t20240315", "1\tu\t1\t20240313", "bad"],
                   src_file="logs/ad_data_20240315.txt").unionByName(old)
    affected = {r.day for r in jobs.restate_from_table(new, table, bad, report, "2024-03-16").collect()}
    assert affected == {"20240313", "20240315"}
    got = sorted(tuple(r) for r in jobs.read_day_partitions(spark, report).collect())
    assert got == [("1", "20240313", 2, 0, "0.00%"), ("1", "20240315", 1, 0, "0.00%")]
    listed = jobs.read_event_table(spark, table).filter(F.col("day").isin(["20240315"]))
    plan = listed._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan and "20240315" in plan
