"""Corrected log files, visit sessions, merged stream results and the click model's backtest, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import random

from adtally.plans import backtest, jobs

FILE = "logs/ad_data_20240311.txt"
VERSION = "src_file string, version long, offset long, line string"


def load(spark, roots, version: int, *lines: str):
    rows = [(FILE, version, k, line) for k, line in enumerate(lines)]
    changed = jobs.reload_ad_log(spark.createDataFrame(rows, VERSION), *roots).collect()
    report = {(r.area_id, r.day): (r.pv, r.click) for r in jobs.read_day_partitions(spark, roots[2]).collect()}
    return sorted(tuple(r) for r in changed), report


def test_a_corrected_file_changes_the_days_that_either_version_names(spark, tmp):
    roots = [f"{tmp}/{name}" for name in ("events", "bad", "report")]
    other = spark.createDataFrame([("logs/ad_data_20240312.txt", 0, "1\tu\t1\t20240311"),
                                   ("logs/ad_data_20240312.txt", 9, "2\tu\t1\t20240312")],
                                  "src_file string, offset long, line string")
    jobs.load_and_report(other, *roots)
    changed, report = load(spark, roots, 1, "1\tu\t1\t20240311", "1\tu\t2\t20240310", "broken")
    assert changed == [("1", "20240310", 0, 0, 0, 1), ("1", "20240311", 1, 0, 2, 0)]
    changed, report = load(spark, roots, 3, "1\tu\t1\t20240311", "3\tu\t1\t20240311")
    assert changed == [("1", "20240310", 0, 1, 0, 0), ("3", "20240311", 0, 0, 1, 0)]
    assert report == {("1", "20240311"): (2, 0), ("3", "20240311"): (1, 0), ("2", "20240312"): (1, 0)}
    assert jobs.read_quarantine(spark, roots[1]).count() == 0
    for version in (2, 3):  # an older version that comes late, and the same one again
        assert load(spark, roots, version, "9\tu\t1\t20240309") == ([], report)


def test_days_left_by_a_stopped_run_are_reported_by_the_next(spark, tmp, monkeypatch):
    roots = [f"{tmp}/{name}" for name in ("events", "bad", "report")]
    load(spark, roots, 1, "1\tu\t1\t20240310")
    with monkeypatch.context() as patched:
        patched.setattr(jobs, "write_day_partitions", lambda *args: 1 / 0)
        try:
            load(spark, roots, 2, "1\tu\t1\t20240311")
        except ZeroDivisionError:
            pass
    _, report = load(spark, roots, 2, "1\tu\t1\t20240311")
    assert report == {("1", "20240311"): (1, 0)}


def saved_files(spark) -> dict[str, int]:
    """Size of each file in the session's checkpoint folder."""
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    return {path: os.path.getsize(path) for folder, _, names in os.walk(root)
            for path in (os.path.join(folder, name) for name in names)}


def test_a_load_makes_no_further_copy_of_the_log(spark, tmp):
    rng, roots = random.Random(5), [f"{tmp}/{name}" for name in ("events", "bad", "report")]
    lines = [f"1\t{rng.randbytes(100).hex()}\t1\t20240311" for _ in range(3000)]  # made-up user ids
    before = saved_files(spark)
    load(spark, roots, 1, *lines)
    assert sum(size for path, size in saved_files(spark).items() if path not in before) < 100 * len(lines)


def test_a_load_reads_the_log_four_times(spark, tmp):
    """To look for repeated lines, to list files and days, to write the events and to write the malformed lines."""
    roots, read = [f"{tmp}/{name}" for name in ("events", "bad", "report")], spark.sparkContext.accumulator(0)
    rows = [(FILE, 0, "1\tu\t1\t20240311"), (FILE, 5, "broken"), (FILE, 9, None), ("logs/other.txt", 0, "1\tu\t1\t20240310")]
    lines = spark.createDataFrame(spark.sparkContext.parallelize(rows, 1).map(lambda row: read.add(1) or row),
                                  "src_file string, offset long, line string")
    for passes in (4, 8):  # the second load replaces the rows of the first
        jobs.load_and_report(lines, *roots)
        assert read.value == passes * len(rows)
    assert jobs.read_event_table(spark, roots[0]).count() == 2
    assert [r.line for r in jobs.read_quarantine(spark, roots[1]).collect()] == ["broken"]


def test_a_file_of_lines_without_text_leaves_its_days_and_quarantine_empty(spark, tmp):
    roots = [f"{tmp}/{name}" for name in ("events", "bad", "report")]
    load(spark, roots, 1, "1\tu\t1\t20240311", "broken")
    assert load(spark, roots, 2, None) == ([("1", "20240311", 1, 0, 0, 0)], {})
    assert jobs.read_event_table(spark, roots[0]).count() == jobs.read_quarantine(spark, roots[1]).count() == 0


def test_repeated_lines_count_once_and_leave_no_folder(spark, tmp):
    roots = [f"{tmp}/{name}" for name in ("events", "bad", "report")]
    rows = [(FILE, 0, "1\tu\t1\t20240311"), (FILE, 0, "1\tu\t1\t20240311"), (FILE, 5, "2\tu\t1\t20240311"),
            (FILE, 5, "broken"), (FILE, 9, "1\tu\t2\t20240311"), (FILE, 9, "1 broken")]
    before = saved_files(spark)
    _, changed = jobs.load_and_report(spark.createDataFrame(rows, "src_file string, offset long, line string"), *roots)
    assert [tuple(r) for r in changed.collect()] == [("1", "20240311", 0, 0, 1, 0)]
    assert sorted(r.line for r in jobs.read_quarantine(spark, roots[1]).collect()) == ["1 broken", "broken"]
    assert not any("log-lines" in path for path in saved_files(spark).keys() - before.keys())


EVENT = "event_id long, ts timestamp, user_id string, area_id string, view_type string"


def test_later_events_change_no_earlier_score(spark):
    rng, rows = random.Random(8), []
    for k in range(3000):
        area = rng.choice("123")
        day = dt.datetime(2024, 3, 10) + dt.timedelta(days=rng.randrange(9), minutes=rng.randrange(1440))
        clicked = rng.random() < {"1": 0.05, "2": 0.2, "3": 0.5}[area]
        rows.append((k, day, f"u{k % 50}" if k % 11 else None, area if k % 13 else None, "2" if clicked else "1"))
    rows.append((9999, None, "u1", "1", "1"))
    profiles = spark.createDataFrame([("u1", 30, "male", 5), ("u1", 31, "male", 5), ("u2", None, "x", 200)],
                                     "user_id string, age int, gender string, score int")
    score = lambda rows: {r.event_id: r.p_click for r in backtest.backtest(spark.createDataFrame(rows, EVENT), profiles).collect()}
    border = dt.datetime(2024, 3, 17)
    changed = [(*r[:4], "2") if r[1] and r[1] >= border else r for r in rows]
    before, after = score(rows), score(changed)
    assert before.keys() == {r[0] for r in rows if r[1] and r[1] >= dt.datetime(2024, 3, 15)}
    # The border's own day is scored by what came before it, too.
    same = [r[0] for r in rows if r[1] and dt.datetime(2024, 3, 15) <= r[1] < border + dt.timedelta(days=1)]
    assert all(abs(before[k] - after[k]) < 1e-12 for k in same)
    assert any(abs(before[k] - after[k]) > 0.01 for k in before)


def test_daily_report_counts_pairs(spark):
    rows = [(1, True, 0.5), (1, False, 0.5), (1, False, 0.2), (1, True, 0.1), (2, False, 0.3)]
    found = backtest.daily_report(spark.createDataFrame(rows, "date int, clicked boolean, p_click double")).collect()
    assert {r.date: (r.events, r.clicks, round(r.mean_p_click, 9), r.auc) for r in found} == {
        1: (4, 2, 0.325, 1.5 / 4), 2: (1, 0, 0.3, None)}
