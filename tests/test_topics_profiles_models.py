"""Message decoding, topic summaries, profile cleaning and the two models."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from adtally.operators import profiles as prof
from adtally.operators import topics

from helpers import canon, lines_df

UTC = dt.timezone.utc


def records(spark, rows):
    return spark.createDataFrame(
        rows, "topic string, partition int, offset long, key string, value string, timestamp timestamp")


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s).replace(tzinfo=UTC)


def test_decode_cases(spark):
    t = ts("2024-03-01 00:00:00")
    df = records(spark, [
        ("a", 0, 0, "10.0.0.1", "1709251200123---10.0.0.1", t),
        ("a", 0, 1, "10.0.0.1", "1709251200123---10.0.0.2", t),
        ("a", 0, 2, None, "1709251200123---10.0.0.1", t),
        ("a", 0, 3, "k", "ping", t),
        ("a", 0, 4, "k", "12x---k", t),
        ("a", 0, 5, "k", None, t),
        ("a", 0, 6, "k", "99999999999999999999---k", t),
        ("a", 0, 7, "k", "5---k---x", t),
        ("a", 0, 8, "k", "5\n---k", t),
        ("a", 0, 0, "10.0.0.1", "1709251200123---10.0.0.1", t),
    ])
    got = {r.offset: (r.event_time, r.embedded_key, r.key_matches, r.valid)
           for r in topics.decode(df).collect()}
    assert len(got) == 9
    assert got[8][3] is False
    assert got[0][1:] == ("10.0.0.1", True, True)
    assert got[0][0].astimezone(UTC) == dt.datetime(2024, 3, 1, 0, 0, 0, 123000, tzinfo=UTC)
    assert got[1][1:] == ("10.0.0.2", False, True)
    assert got[2][2] is False
    assert got[3] == (None, None, False, False)
    assert got[4][1:] == ("k", True, False)
    assert got[5] == (None, None, False, False)
    assert got[6][3] is False
    assert got[7][1:] == ("k---x", False, True)


def test_partition_summary_and_redeliveries(spark):
    t1, t2 = ts("2024-03-01 00:00:00"), ts("2024-03-02 00:00:00")
    df = records(spark, [("a", 0, 0, "k", "v", t1), ("a", 0, 3, "k", "v", t2), ("a", 0, 3, "k", "v", t2),
                         ("a", 1, 5, "k", "v", t1)])
    got = {(r.topic, r.partition): (r.n_rows, r.n_records, r.min_offset, r.max_offset, r.missing)
           for r in topics.partition_summary(df).collect()}
    assert got == {("a", 0): (3, 2, 0, 3, 2), ("a", 1): (1, 1, 5, 5, 0)}
    assert [tuple(r) for r in topics.redeliveries(df).collect()] == [("a", 0, 3, 2)]


def test_top_keys_and_delays(spark):
    t = ts("2024-03-01 00:00:01")
    rows = [("a", 0, i, f"k{i % 3}", f"{1709251200000 + i}---k", t) for i in range(12)]
    rows.append(("a", 0, 0, "k0", f"{1709251200000}---k", t))  # redelivered copy
    df = records(spark, rows)
    top = [(r.rank, r.key, r.n_records) for r in topics.top_keys(df, k=2).orderBy("rank").collect()]
    assert top == [(1, "k0", 4), (2, "k1", 4)]
    delays = sorted(r.delay_ms for r in topics.delivery_delays(df).collect())
    assert delays == [1000 - i for i in range(11, -1, -1)]


def test_utc_day_ignores_session_zone(spark):
    df = records(spark, [("a", 0, 0, "k", "v", ts("2024-03-01 23:30:00"))])
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        day = topics.distinct_keys_approx(df).first().day
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert day == dt.date(2024, 3, 1)


def test_profile_clean(spark):
    rows = [("u1", 30, " Male\t", 50), ("u1", 30, "male", None), ("u2", 31, "female", 10),
            ("u2", 32, "female", 10), ("u3", 0, "unknown", 150), ("u4", None, "", -1),
            ("u5", 150, "FEMALE", 100), ("u5", 150, "FEMALE", 100), ("U1", 40, "male", 1)]
    df = spark.createDataFrame(rows, "user_id string, age int, gender string, score int")
    got = {r.user_id: (r.age, r.gender, r.score, r.conflict, r.n_rows)
           for r in prof.profile_clean(df).collect()}
    assert got == {"u1": (30, "male", 50, False, 2), "u2": (None, "female", 10, True, 2),
                   "u3": (None, None, None, False, 1), "u4": (None, None, None, False, 1),
                   "u5": (None, "female", 100, False, 2), "U1": (40, "male", 1, False, 1)}


def test_ctr_by_gender_and_age(spark):
    from adtally.operators import ads
    events = ads.parse_log(lines_df(spark, [
        "1\tu1\t1\td", "1\tu1\t2\td", "1\tu2\t1\td", "1\tnobody\t1\td", "1\tu3\t2\td"]), keep=[])
    profiles = spark.createDataFrame(
        [("u1", 34, "male", 1), ("u2", 9, "female", 1), ("u3", 150, "female", 1), ("u3", 150, "male", 1)],
        "user_id string, age int, gender string, score int")
    g = canon(prof.ctr_by_gender(events, profiles).collect())
    assert g == canon([("male", 1, 1, 100.0, 1), ("female", 1, 0, 0.0, 1),
                       ("unknown", 1, 1, 100.0, 2)])
    a = canon(prof.ctr_by_age_band(events, profiles).collect())
    assert a == canon([("30-39", 1, 1, 100.0), ("0-9", 1, 0, 0.0), ("unknown", 1, 1, 100.0)])
    missing = [tuple(r) for r in prof.users_without_profile(events, profiles).collect()]
    assert missing == [("nobody", 1, "d")]


def test_click_model_held_out(spark, small_dir):
    """The held-out log loss is no worse than always predicting the training click rate."""
    from adtally.plans import models
    scored = models.click_propensity_model(spark, small_dir)
    train_rate = scored.filter(~F.col("is_test")).agg(F.avg("label")).first()[0]
    test = scored.filter(F.col("is_test")).select("label", "p_click").toPandas()
    eps = 1e-9
    p = test.p_click.clip(eps, 1 - eps)
    model_loss = -np.mean(test.label * np.log(p) + (1 - test.label) * np.log(1 - p))
    base_loss = -np.mean(test.label * np.log(train_rate) + (1 - test.label) * np.log(1 - train_rate))
    assert len(test) > 0 and model_loss <= base_loss + 0.01
    assert 0.0 <= models.held_out_auc(scored) <= 1.0


def test_click_model_ranks_clicks_of_an_area_that_draws_them(spark, tmp_path):
    # Made-up log: nine in ten events of area "a" are clicks, one in ten elsewhere; one user has a third of all rows.
    from adtally.plans import models
    number = F.col("id")
    click = (number % 10 == 0) != (number % 2 == 0)
    spark.range(4000).select(
        F.concat_ws("\t", F.when(number % 2 == 0, "a").otherwise("b"), F.when(number % 3 == 0, "hot").otherwise(
            F.concat(F.lit("u"), (number % 50).cast("string"))), F.when(click, "2").otherwise("1"),
            F.lit("20240301")).alias("line"), number.alias("offset"), F.lit("log").alias("src_file")
    ).write.parquet(f"{tmp_path}/ad_log.parquet")
    spark.createDataFrame([("hot", 30, "male", 1)], "user_id string, age int, gender string, score int"
                          ).write.parquet(f"{tmp_path}/user_profile.parquet")
    scored = models.click_propensity_model(spark, str(tmp_path))
    assert scored.count() == 4000 and models.held_out_auc(scored) > 0.8


def test_click_model_trains_on_few_rows_however_many_users(spark, tmp_path, monkeypatch):
    # Made-up log: 500 users without a profile in two areas on one day, seen alike by the model.
    from adtally.plans import models
    number, seen, pipeline = F.col("id"), [], models.click_pipeline

    class Counting:
        def fit(self, rows):
            seen.append(rows.count())
            return pipeline().fit(rows)

    monkeypatch.setattr(models, "click_pipeline", Counting)
    spark.range(3000).select(
        F.format_string("%d\tu%d\t%d\t20240301", number % 2, number % 500, number % 3).alias("line"),
        number.alias("offset"), F.lit("log").alias("src_file")).write.parquet(f"{tmp_path}/ad_log.parquet")
    spark.createDataFrame([], "user_id string, age int, gender string, score int"
                          ).write.parquet(f"{tmp_path}/user_profile.parquet")
    scored = models.click_propensity_model(spark, str(tmp_path))
    assert seen == [4]  # an area and an outcome each
    assert scored.where("p_click > 0 AND p_click < 1").count() == 3000


def test_segments_are_nearest_centres(spark, small_dir):
    from adtally.plans import models
    from adtally.plans.ad_reports import ad_events
    from adtally.sources.tables import read_table
    users = models.user_features(ad_events(spark, small_dir), read_table(spark, small_dir, "user_profile"))
    model = models.segment_pipeline(k=3).fit(users)
    out = model.transform(users).select("features", "segment").collect()
    centres = np.array(model.stages[-1].clusterCenters())
    for r in out:
        d = ((centres - r.features.toArray()) ** 2).sum(axis=1)
        assert r.segment == int(np.argmin(d))
    assert len({r.segment for r in out}) == 3
