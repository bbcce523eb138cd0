"""Streaming jobs on file sources: restarts, replays and the batch threshold."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from adtally.operators import topics
from adtally.streaming.min_batch import replay_min_batch
from adtally.streaming.topics import RECORD_SCHEMA, TopicConfig, publish, read_topic


def write_text(folder: str, name: str, lines: list[str]) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
        fh.write("".join(line + "\n" for line in lines))


def add_records(spark, folder: str, rows: list[tuple]) -> None:
    spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def rec(partition: int, offset: int, key, value="v", topic="t", ts="2024-03-01 00:00:00"):
    import datetime as dt
    return (topic, partition, offset, key, value, dt.datetime.fromisoformat(ts))


def test_hour_of_a_time_beyond_the_timestamp_range_is_null(spark):
    row = spark.createDataFrame([(2**63 - 1,), (3_600_001,)], "ms long").select(topics.hour_start(F.col("ms")).alias("h"))
    assert [r.h is None for r in row.collect()] == [True, False]


def wave_rows(sizes: list[int]) -> list[tuple]:
    rows, off = [], 0
    for wave, n in enumerate(sizes):
        for _ in range(n):
            rows.append(("t", 0, off, f"k{off}", "v", wave))
            off += 1
    return rows


def test_min_batch_replay_waves(spark):
    df = spark.createDataFrame(wave_rows([4, 5, 3, 10, 2]),
                               "topic string, partition int, offset long, key string, value string, wave int")
    got = replay_min_batch(df, "wave").groupBy("batch_no", "batch_size").count().collect()
    assert sorted(tuple(r) for r in got) == [(1, 12, 12), (2, 10, 10)]


def test_publish_key_picks_partition(spark, tmp):
    cfg = TopicConfig(topic="hits", path=os.path.join(tmp, "topic"), partitions=4)
    msgs = spark.createDataFrame([(f"10.0.0.{i % 7}", f"v{i}") for i in range(60)], "key string, value string")
    assert publish(msgs, cfg)["published"] == 60
    publish(msgs.limit(10), cfg)
    back = read_topic(spark, cfg)
    assert back.count() == 70
    per_key = back.groupBy("key").agg(F.count_distinct("partition").alias("n")).collect()
    assert all(r.n == 1 for r in per_key)
    assert back.groupBy("partition", "offset").count().filter("count > 1").count() == 0


def test_kafka_options():
    from adtally.streaming.topics import consumer_options, producer_options
    cfg = TopicConfig(topic="ip-hits", bootstrap_servers="b1:9092,b2:9092")
    assert producer_options(cfg) == {"kafka.bootstrap.servers": "b1:9092,b2:9092",
                                     "topic": "ip-hits", "kafka.acks": "1"}
    assert consumer_options(cfg)["startingOffsets"] == "earliest"
    assert consumer_options(cfg)["subscribe"] == "ip-hits"
    with pytest.raises(ValueError):
        TopicConfig(topic="x").kafka_options()


def test_publish_counts_rows_left_out(spark, tmp):
    from adtally.streaming.topics import publish_rows
    rows = spark.createDataFrame(
        [(1, "10.0.0.1", "2024-03-01 02:00:00.487591"), (2, None, "2024-03-01 02:00:00"),
         (3, "10.0.0.2", None)], "hit_id long, ip string, ts string").selectExpr(
        "hit_id", "ip", "cast(ts as timestamp) as ts")
    cfg = TopicConfig(topic="hits", path=os.path.join(tmp, "topic"))
    assert publish_rows(rows, cfg) == {"published": 1, "not_published": 2}
    assert [tuple(r) for r in read_topic(spark, cfg).select("key", "value").collect()] == [
        ("10.0.0.1", "1709258400487---10.0.0.1")]
