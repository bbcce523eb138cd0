"""Reach plan, click drivers, forecast, current users and book search, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
from pyspark.sql import functions as F

from adtally.operators import timeline
from adtally.operators.words import tokenize
from adtally.plans import book_index, click_drivers, forecast, reach

from helpers import canon

START = dt.datetime(2024, 3, 1)
PROFILE = "user_id string, age int, gender string, score int"


def made_up_events(n: int, seed: int, users: int = 40, areas: int = 12) -> list[tuple]:
    rng = random.Random(seed)
    pick = lambda values: rng.choice(values) if rng.random() > 0.05 else rng.choice([None, ""])
    return [(k, START + dt.timedelta(minutes=rng.randrange(30_000)) if k % 29 else None, pick([f"u{i}" for i in range(users)]),
             pick([f"a{i}" for i in range(1 + rng.randrange(areas))]), rng.choice(["1", "1", "1", "2", "01", None])) for k in range(n)]


def test_each_booked_area_adds_most_new_users(spark, monkeypatch):
    monkeypatch.setattr(reach, "LOOKAHEAD", 3)  # several passes, some of which guess wrong
    rows = made_up_events(400, 5, users=150)
    seen_in: dict[str, set] = {}
    for _, _, user, area, kind in rows:
        if kind == "1" and user is not None and area is not None:
            seen_in.setdefault(area, set()).add(user)
    reached, want = set(), []
    while any(users - reached for users in seen_in.values()):
        area = min(seen_in, key=lambda a: (-len(seen_in[a] - reached), a.encode()))
        new = len(seen_in[area] - reached)
        reached |= seen_in[area]
        want.append((len(want) + 1, area, len(seen_in[area]), new, len(reached), len(reached) / len(set().union(*seen_in.values()))))
    plan = reach.reach_plan(spark.createDataFrame(rows, timeline.EVENT_SCHEMA))
    assert canon(plan.collect()) == canon(want) and len(want) > 5
    assert reach.reach_plan(spark.createDataFrame([], timeline.EVENT_SCHEMA)).count() == 0


def test_no_coefficient_can_be_improved(spark):
    rows = made_up_events(1500, 6)
    profiles = spark.createDataFrame([(f"u{k}", 20 + k, ["male", "female", "?"][k % 3], k * 3) for k in range(30)], PROFILE)
    events = spark.createDataFrame(rows, timeline.EVENT_SCHEMA)
    found = click_drivers.click_drivers(events, profiles).collect()
    weights = {(r.trait, r.level): np.log(r.effect) for r in found}
    groups = click_drivers.trait_groups(events, profiles).collect()
    n_events = sum(ts is not None and area is not None for _, ts, _, area, _ in rows)
    assert sum(g.events for g in groups) == n_events
    for trait in click_drivers.TRAITS:
        assert abs(sum(w for (t, _), w in weights.items() if t == trait)) < 1e-7
        assert sum(r.n_events for r in found if r.trait == trait) == n_events
    scores = np.array([sum(weights[t, g[t]] for t in click_drivers.TRAITS) for g in groups])
    clicks, events_in = np.array([g.clicks for g in groups]), np.array([g.events for g in groups])
    low, high = -20.0, 20.0  # the intercept balances predicted and actual clicks
    for _ in range(80):
        middle = (low + high) / 2
        short = (events_in / (1 + np.exp(-scores - middle))).sum() < clicks.sum()
        low, high = (middle, high) if short else (low, middle)
    left = clicks - events_in / (1 + np.exp(-scores - low))
    for (trait, level), weight in weights.items():
        assert abs(sum(x for x, g in zip(left, groups) if g[trait] == level) - weight) < 1e-6
    only_clicks = spark.createDataFrame([(1, START, "u1", "a", "2")], timeline.EVENT_SCHEMA)
    assert click_drivers.click_drivers(only_clicks, profiles).count() == 0


def test_forecast_follows_the_week_and_ignores_later_files(spark):
    def rows(last: int, weekend: int) -> list[tuple]:
        days = [dt.date(2024, 3, 1) + dt.timedelta(days=k) for k in range(last)]
        return [(f"logs/ad_data_{d:%Y%m%d}.txt", area, "1", f"{d:%Y%m%d}") for d in days for area, n in (("a", 20), ("b", 5))
                for _ in range(n * (weekend if d.weekday() > 4 else 1))]
    odd = [("logs/ad_data_20240303.txt", "only odd days", "1", "soon"), ("logs/ad_data_20240325.txt", "new", "1", "20240325"),
           ("logs/ad_data_20240303.txt", "a", "1", "20240110"), ("logs/ad_data_20240303.txt", "clicks", "2", "20240303")]
    schema = "src_file string, area_id string, view_type string, day string"
    run = lambda events: {(r.area_id, r.day): r for r in forecast.forecast_impressions(spark.createDataFrame(events, schema)).collect()}
    found = run(rows(30, 2) + odd)
    assert {area for area, _ in found} == {"a", "b", "only odd days"} and len(found) == 21
    for (area, day), r in found.items():
        want = {"a": 20, "b": 5}.get(area, 0) * (2 if day in ("20240324", "20240330") else 1)
        assert r.pv == want and abs(r.pv_forecast - want) < 0.2
        assert 0 <= r.pv_low <= r.pv_forecast <= r.pv_high
    known = run(rows(23, 2) + odd)
    assert all(abs(known[key].pv_forecast - r.pv_forecast) < 1e-9 and known[key].pv == 0 for key, r in found.items())
    assert run([]) == {}


def test_a_changed_book_replaces_its_own_entries_only(spark, tmp):
    books = lambda rows: spark.createDataFrame(rows, "src_file string, line_no long, line string")
    find = lambda *words: sorted(tuple(r) for r in book_index.search(spark, tmp, list(words)).collect())
    book_index.index_books(books([("a", 1, "The cat, the CAT"), ("a", 2, "a 'dog' --"), ("a", 3, "cat\tcafé dog"), ("b", 1, "cat dog"),
                                  ("b", 2, "")]), tmp)
    assert find("Cat") == [("a", 1), ("a", 3), ("b", 1)]
    assert find("dog", "cat", "cat!") == [("a", 3), ("b", 1)]
    assert find("CAFÉ", "cat") == [("a", 3)]
    assert find("cat", "bird") == find("--") == find() == []
    book_index.index_books(books([("a", 1, "bird"), ("c", 5, "cat")]), tmp)
    assert find("cat") == [("b", 1), ("c", 5)] and find("bird") == [("a", 1)]
    # A run that stops before it lists its books changes nothing that readers see.
    spark.createDataFrame([("cat", "b", [9])], "word string, src_file string, line_nos array<long>").selectExpr(
        "*", f"int(pmod(xxhash64(word), {book_index.PARTS})) AS part").write.partitionBy("part").parquet(f"{tmp}/words/load=2")
    assert find("cat") == [("b", 1), ("c", 5)]
    book_index.index_books(books([("b", 1, " ")]), tmp)
    assert find("cat") == [("c", 5)]
    plan = book_index.search(spark, tmp, ["cat"])._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(part" in plan or "part#" in plan.split("PartitionFilters:")[1].split("]")[0]


def test_lines_give_the_words_that_their_tokens_give_alone(spark):
    # Made-up lines: sigmas at word ends, accents after spaces and letters, marks that other characters turn into, no text.
    texts = ["\u039f\u0394\u039f\u03a3 \u03a3\u03a3' \u03a3 A\u03a3.B", "e \u0301e e\u0301 \u0323\u0301 E\u0301\tE\u0323\u0301\r\u0301", "\u037e \u1fef a\u037e \u212a\u212b \u0130I",
             "\u1100 \u1161\u1100\u1161 \u00a0x\u00a0 \u2003", "The the, THE (the) -- ''", "", " ", None]
    rows = [(f"b{k % 2}", None if k == 4 else k // 4, text) for k, text in enumerate(texts * 2)]
    lines = spark.createDataFrame(rows, "src_file string, line_no long, line string")
    tokens = tokenize(lines, keep=["src_file", "line_no"]).select("src_file", "line_no", book_index.index_word(F.col("token")).alias("word"))
    expected = {}
    for r in tokens.where("word <> ''").collect():
        expected.setdefault((r.word, r.src_file), set()).update([] if r.line_no is None else [r.line_no])
    found = {(r.word, r.src_file): r.line_nos for r in book_index.word_lines(lines, 3).collect()}
    assert found == {key: sorted(line_nos) for key, line_nos in expected.items()}


def test_longer_books_are_indexed_by_more_tasks(spark, tmp, monkeypatch):
    asked, word_lines = [], book_index.word_lines
    monkeypatch.setattr(book_index, "TASK_BYTES", 1000)
    monkeypatch.setattr(book_index, "word_lines", lambda lines, tasks: asked.append(tasks) or word_lines(lines, tasks))
    for n in (0, 50, 500):
        lines = spark.range(n).selectExpr("'book' AS src_file", "id AS line_no", "'ten bytes!' AS line")
        book_index.index_books(lines, f"{tmp}/{n}")
        if n:
            assert [len(r.line_nos) for r in book_index.read_index(spark, f"{tmp}/{n}").collect()] == [n, n]
    assert asked == [1, 1, 6]
