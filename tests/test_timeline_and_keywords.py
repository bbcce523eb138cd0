"""Timed events, reach, change points and keywords on built inputs."""

from __future__ import annotations

import math

import pytest

from adtally.operators import ads, timeline, words

from helpers import canon, lines_df


def timed(spark, rows):
    """Events from (event_id, milliseconds, user, area, type)."""
    raw = spark.createDataFrame(rows, "event_id long, ms long, user_id string, area_id string, view_type string")
    return raw.selectExpr("event_id", "timestamp_millis(ms) AS ts", "user_id", "area_id", "view_type")


@pytest.mark.parametrize("block_ms", [1, 10, 3_600_000])
def test_clicks_find_their_impression_across_blocks(spark, block_ms):
    events = timed(spark, [
        (1, 100, "u", "a", "1"), (2, 100, "u", "a", "1"), (3, 100, "u", "a", "2"), (4, 145, "u", "a", None),
        (5, 99, "u", "a", "2"), (6, 150, "u", "b", "2"), (7, 150, "v", "a", "2"), (8, None, "u", "a", "2"),
        (9, 150, None, "a", "2"), (10, 160, "u", "a", "1"), (11, 170, "", "", "1"), (12, 171, "", "", " 1")])
    got = timeline.attribute_clicks(events, block_ms).collect()
    assert canon(got) == canon([(3, 2, 0), (4, 2, 45), (5, None, None), (6, None, None), (7, None, None),
                                (8, None, None), (9, None, None), (12, 11, 1)])


def test_areas_in_first_seen_order(spark):
    day = 86_400_000
    events = timed(spark, [(5, 10, "u", "b", "1"), (4, 10, "u", "c", "2"), (1, 20, "u", "a", "1"), (2, 30, "u", "b", "1"),
                           (3, day, "u", "a", "1"), (6, 5, None, "a", "1"), (7, None, "u", "z", "1")])
    got = {(r.user_id, r.day): r.areas for r in timeline.user_day_areas(events).collect()}
    assert got == {("u", "19700101"): ["c", "b", "a"], ("u", "19700102"): ["a"]}


def test_reach_counts_users_with_only_clicks(spark):
    lines = ["a\tu\t1\td", "b\tu\t1\td", "a\tu\t2\td", "a\tv\t2\td", "a\tw\t1\td", "a\tx\t1\td", "a\tx\t3\td"]
    got = ads.reach_frequency(ads.parse_log(lines_df(spark, lines), keep=[])).collect()
    assert canon(got) == canon([("d", 0, 1, 1), ("d", 1, 2, 1), ("d", 2, 1, 1)])


def test_change_after_equal_ratios(spark):
    """Three days at 1 click in 3 views, then the same ratio, then another; a lone earlier day is no month."""
    day = lambda d, pv, click: [f"a\tu\t1\t{d}"] * pv + [f"a\tu\t2\t{d}"] * click
    lines = day("20240101", 3, 1) + day("20240102", 3, 1) + day("20240103", 6, 2) + day("20240104", 3, 2)
    lines += day("20240305", 1, 0) + day("20240306", 1, 1) + day("20240230", 1, 1)
    got = ads.ctr_change_points(ads.parse_log(lines_df(spark, lines), keep=[])).collect()
    third = 1 / 3 * 100
    assert canon(got) == canon([("a", "20240104", 2 / 3 * 100, third, 0.0)])


def test_repeats_per_collector(spark):
    one = lines_df(spark, ["x", "x", "x", ""], src_file="logs/c1/ad_data_20240105.txt")
    two = lines_df(spark, ["x", "y"], src_file="logs/c1/ad_data_20240105-b.txt")
    bare = lines_df(spark, ["x"], src_file="other.txt")
    got = ads.collector_duplicates(one.union(two).union(bare)).collect()
    assert canon(got) == canon([("c1", "20240105", 6, 2, 2 / 6), (None, None, 1, 0, 0.0)])


def test_keywords_of_files(spark):
    rows = [("f", "The cat, the CAT. -- the"), ("g", "the dog (dog)"), ("h", "...")]
    got = words.file_keywords(spark.createDataFrame(rows, "src_file string, line string")).collect()
    two = round(2 * math.log(2), 6)
    assert canon(got) == canon([("f", 1, "cat", 2, two), ("f", 2, "the", 3, 0.0),
                                ("g", 1, "dog", 2, two), ("g", 2, "the", 1, 0.0)])
