"""Property tests on random lines: the fast validity check and both tokenizers."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from adtally.functions.adlog import is_valid_line, malformed_reason, split_fields
from adtally.operators import words

from test_words import py_space, py_whitespace

# Lines built from the characters that matter to the parsers.
ALPHABET = ["a", "1", "\t", "\r", " ", "\n", "\f", "\x0b", "\xa0", "é", "-", '"']
LINES = st.lists(st.text(alphabet=ALPHABET, max_size=14), min_size=1, max_size=40)


def py_fields(line: str) -> list[str] | None:
    if line.endswith("\r"):
        line = line[:-1]
    f = line.split("\t")
    return f if len(f) >= 4 and f[3] != "" else None


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=LINES)
def test_validity_matches_split_rule(spark, lines):
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, line string")
    rows = df.select("i", is_valid_line(F.col("line")).alias("v"),
                     malformed_reason(split_fields(F.col("line"))).alias("r"),
                     split_fields(F.col("line")).alias("f")).orderBy("i").collect()
    for line, r in zip(lines, rows):
        want = py_fields(line)
        assert r.v == (want is not None), repr(line)
        assert (r.r is None) == (want is not None), repr(line)
        if want is not None:
            assert r.f[:4] == want[:4], repr(line)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=LINES)
def test_tokenizers_match_rules(spark, lines):
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "line_no long, line string")
    for mode, rule in (("whitespace", py_whitespace), ("space", py_space)):
        got = {}
        for r in words.tokenize(df, mode, keep=["line_no"], with_pos=True).collect():
            got.setdefault(r.line_no, []).append((r.pos, r.token))
        for i, line in enumerate(lines):
            assert [t for _, t in sorted(got.get(i, []))] == rule(line), (mode, repr(line))
