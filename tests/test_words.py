"""Tokenizers and word counts against plain-Python versions of the rules."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from adtally.operators import sketches, words

from helpers import canon

TOKEN_CASES = [
    ("A a a.", ["A", "a", "a."], ["A", "a", "a."]),
    ("a  b", ["a", "b"], ["a", "", "b"]),
    (" a", ["a"], ["", "a"]),
    ("a  ", ["a"], ["a"]),
    ("", [], [""]),
    ("   ", [], []),
    ("a\tb", ["a", "b"], ["a\tb"]),
    ("a\fb", ["a", "b"], ["a\fb"]),
    ("a\x0bb", ["a\x0bb"], ["a\x0bb"]),
    ("a\xa0b", ["a\xa0b"], ["a\xa0b"]),
    (" \t ", [], ["", "\t"]),
    ("é é", ["é", "é"], ["é", "é"]),
    ("a\r", ["a"], ["a\r"]),
]


def py_whitespace(line: str) -> list[str]:
    return re.findall(r"[^ \t\n\r\f]+", line)


def py_space(line: str) -> list[str]:
    if line == "":
        return [""]
    parts = line.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@pytest.mark.parametrize("line,ws,sp", TOKEN_CASES)
def test_token_rules(spark, line, ws, sp):
    assert py_whitespace(line) == ws and py_space(line) == sp
    df = spark.createDataFrame([(1, line)], "line_no long, line string")
    got_ws = [r.token for r in words.tokenize(df, "whitespace", keep=["line_no"], with_pos=True)
              .orderBy("pos").collect()]
    got_sp = [r.token for r in words.tokenize(df, "space", keep=["line_no"], with_pos=True)
              .orderBy("pos").collect()]
    assert got_ws == ws
    assert got_sp == sp


def test_word_counts_match_brute_force(spark, small_dir):
    from adtally.plans.word_reports import text_lines
    lines = text_lines(spark, small_dir)
    texts = [r.line for r in lines.collect()]
    for mode, rule in (("whitespace", py_whitespace), ("space", py_space)):
        want = Counter(t for line in texts for t in rule(line))
        got = {r.word: r.cnt for r in words.word_count(lines, mode).collect()}
        assert got == dict(want), mode


def test_per_file_sums_to_total(spark, small_dir):
    from adtally.plans.word_reports import text_lines
    lines = text_lines(spark, small_dir)
    per_file = (words.word_count_per_file(lines).groupBy("word").agg(F.sum("cnt").alias("cnt")))
    assert canon(per_file.collect()) == canon(words.word_count(lines).collect())


def test_top_words_ties_by_bytes(spark):
    df = spark.createDataFrame([("b", 2), ("a", 2), ("c", 5), ("B", 2)], "word string, cnt long")
    got = [tuple(r) for r in words.top_words(df, k=3).collect()]
    assert got == [(1, "c", 5), (2, "B", 2), (3, "a", 2)]


def test_frequent_items_guarantees(spark):
    # A made-up skewed stream: word i appears about 2000 / (i + 1) times.
    items = [f"w{i}" for i in range(300) for _ in range(max(1, 2000 // (i + 1)))]
    df = spark.createDataFrame([(w,) for w in items], "token string").repartition(5)
    support, error = 0.01, 0.002
    got = {r.item: r.cnt for r in sketches.frequent_items(df, "token", support, error).collect()}
    true, n = Counter(items), len(items)
    for w, c in true.items():
        if c >= support * n:
            assert w in got
        if c < (support - error) * n:
            assert w not in got
    for w, est in got.items():
        assert abs(est - true[w]) <= error * n


def test_frequent_items_with_more_words_than_counters(spark):
    # A made-up stream of 600,000 items, 300,000 of them distinct, dealt over several tasks.
    number = F.col("id")
    items = spark.range(0, 600_000, 1, 6).select(
        F.when(number % 400 == 0, "often").when(number % 1050 == 1, "between").when(number % 1200 == 2, "seldom")
        .when(number % 5000 != 3, F.concat(F.lit("w"), (number % 300_000).cast("string"))).alias("token"))
    n = items.where("token IS NOT NULL").count()
    true = {r.token: r["count"] for r in items.where("token NOT LIKE 'w%'").groupBy("token").count().collect()}
    got = {r.item: r.cnt for r in sketches.frequent_items(items, "token", 0.001, 0.0001).collect()}
    assert "often" in got and set(got) <= {"often", "between"}
    assert all(0 <= est - true[word] <= 0.0001 * n for word, est in got.items())
    assert sketches.frequent_items(items.limit(0), "token", 0.001, 0.0001).collect() == []


def test_heavy_words_read_the_text_once_without_python(spark, small_dir):
    from adtally.plans import word_reports
    plan = word_reports.heavy_words_approx(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "Pandas" not in plan


def test_distinct_words_estimate(spark, small_dir):
    from adtally.plans import word_reports
    exact = word_reports.word_count(spark, small_dir).count()
    est = word_reports.distinct_words_approx(spark, small_dir).first().n_words_est
    assert abs(est - exact) <= 0.02 * exact
