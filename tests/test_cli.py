"""The command line runs the batch jobs end to end on small files."""

from __future__ import annotations

import glob
import os

import pytest

from adtally.cli import main

from test_ads import GOLDEN, GOLDEN_RANKING, golden_lines
from test_jobs_and_sinks import part_text, write_log


def test_cli_jobs(spark, tmp, capsys):
    logs = os.path.join(tmp, "logs")
    write_log(logs, "ad_data_20171224.txt", golden_lines())
    report = os.path.join(tmp, "report")
    assert main(["ctr-report", logs, report, "--key-ordered"]) == 0
    assert part_text(report).splitlines() == ["\t".join(str(x) for x in r) for r in GOLDEN]
    with pytest.raises(Exception):
        main(["ctr-report", logs, report])
    assert main(["ctr-report", logs, report, "--overwrite"]) == 0

    ranked = os.path.join(tmp, "ranked")
    assert main(["rank-days", logs, ranked, "--counts", os.path.join(tmp, "counts")]) == 0
    assert part_text(ranked).splitlines() == [f"{d}\t{n}" for d, n in GOLDEN_RANKING]

    daily = os.path.join(tmp, "daily")
    assert main(["daily-report", logs, daily, "--run-date", "2017-12-26"]) == 0
    assert glob.glob(os.path.join(daily, "day=20171225", "*.parquet"))

    words = os.path.join(tmp, "words")
    assert main(["word-count", logs, words]) == 0
    assert "20171224\t" in part_text(words)
    with pytest.raises(ValueError):
        main(["word-count", logs, logs])


def test_cli_export_ingest_and_space_count(spark, tmp):
    from adtally.plans.jobs import read_event_table
    from adtally.sources.sinks import read_sequence_file
    keyed = os.path.join(tmp, "keyed.parquet")
    spark.createDataFrame([(1, "a b"), (None, "x"), (2, "")], "key long, value string").write.parquet(keyed)
    seq, rejects = os.path.join(tmp, "seq"), os.path.join(tmp, "rejects")
    assert main(["export-sequence", keyed, seq, "--rejects", rejects]) == 0
    assert sorted(tuple(r) for r in read_sequence_file(spark, seq).collect()) == [(1, "a b"), (2, "")]
    assert [r.reason for r in spark.read.parquet(rejects).collect()] == ["null_key"]

    log = os.path.join(tmp, "log.parquet")
    spark.createDataFrame([("f/ad_data_20240301.txt", 0, "1\tu\t1\t20240301"),
                           ("f/ad_data_20240301.txt", 20, "bad")],
                          "src_file string, offset long, line string").write.parquet(log)
    events, bad = os.path.join(tmp, "events"), os.path.join(tmp, "bad")
    assert main(["ingest", log, events, bad]) == 0
    assert main(["ingest", log, events, bad]) == 0
    assert read_event_table(spark, events).count() == 1

    books = os.path.join(tmp, "books")
    write_log(books, "b.txt", ["a  b", " a"])
    tuples = os.path.join(tmp, "tuples")
    assert main(["word-count-space", books, tuples]) == 0
    assert sorted(part_text(tuples).splitlines()) == ["(,2)", "(a,2)", "(b,1)"]
