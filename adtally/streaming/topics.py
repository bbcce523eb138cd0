"""Topic sources and sinks: a Kafka broker, or a folder standing in for a topic.

A topic is addressed by a :class:`TopicConfig`.  With ``bootstrap_servers``
set, reads and writes go through Spark's Kafka connector (the
``spark-sql-kafka-0-10`` package must be on the classpath).  Without it the
topic is a Parquet folder laid out like the connector's rows
(``topic, partition, offset, key, value, timestamp``), which is what tests and
offline replays use.  Either way the job code is the same DataFrame code.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RECORD_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()), T.StructField("timestamp", T.TimestampType())])


@dataclass
class TopicConfig:
    """Where a topic lives.  ``topic=None`` reads every topic of the source."""
    topic: str | None
    bootstrap_servers: str | None = None
    path: str | None = None
    partitions: int = 3
    options: dict[str, str] = field(default_factory=dict)

    def kafka_options(self) -> dict[str, str]:
        if not self.bootstrap_servers:
            raise ValueError("bootstrap_servers is required for a Kafka topic")
        return {"kafka.bootstrap.servers": self.bootstrap_servers, **self.options}


def producer_options(cfg: TopicConfig) -> dict[str, str]:
    """Kafka sink options: the topic, and acknowledgement by the partition leader only."""
    return {**cfg.kafka_options(), "topic": cfg.topic, "kafka.acks": "1"}


def consumer_options(cfg: TopicConfig) -> dict[str, str]:
    """Kafka source options: subscribe from the earliest offset.

    Progress lives in the query checkpoint, which stands for one consumer
    group; Kafka's own group commits are not used.
    """
    target = {"subscribe": cfg.topic} if cfg.topic else {"subscribePattern": ".*"}
    return {**cfg.kafka_options(), **target, "startingOffsets": "earliest"}


def partition_for(key: F.Column, partitions: int) -> F.Column:
    """The partition of a keyed message in a folder topic: a hash of the key."""
    return F.pmod(F.hash(key), F.lit(partitions)).cast("int")


def publish(messages: DataFrame, cfg: TopicConfig) -> dict:
    """Publish ``(key, value)`` string messages; the key picks the partition.

    Returns the number of messages written.  A folder topic appends records
    with per-partition offsets following the ones already there.
    """
    seen = Observation("published")
    messages = messages.observe(seen, F.count(F.lit(1)).alias("published"))
    if cfg.bootstrap_servers:
        (messages.select("key", "value").write.format("kafka")
         .options(**producer_options(cfg)).save())
        return seen.get
    spark = messages.sparkSession
    part = partition_for(F.col("key"), cfg.partitions)
    # Offsets only need to grow and be unique within a partition, so a
    # monotonically increasing id above the topic's last offset will do; no
    # task has to see a whole partition to number it.
    base = _next_offset(spark, cfg)
    rows = messages.select(
        F.lit(cfg.topic).alias("topic"), part.alias("partition"),
        (F.lit(base) + F.monotonically_increasing_id()).alias("offset"),
        "key", "value", F.current_timestamp().alias("timestamp"))
    rows.write.mode("append").parquet(cfg.path)
    return seen.get


def publish_rows(rows: DataFrame, cfg: TopicConfig, key: str = "ip", ts: str = "ts") -> dict:
    """Publish each row as ``key -> <epoch ms>---<key>``; report what was left out.

    Rows with a NULL key or time cannot be published; they are counted while
    the publish runs.  Returns ``{"published": n, "not_published": m}``.
    """
    from adtally.operators.topics import encode_messages
    skipped = Observation("not_published")
    watched = rows.observe(skipped, F.count_if(F.col(key).isNull() | F.col(ts).isNull())
                           .alias("not_published"))
    result = publish(encode_messages(watched, key, ts), cfg)
    return {**result, **skipped.get}


def _next_offset(spark: SparkSession, cfg: TopicConfig) -> int:
    from adtally.sources.paths import exists
    if cfg.path and exists(spark, cfg.path):
        last = (spark.read.schema(RECORD_SCHEMA).parquet(cfg.path)
                .filter(F.col("topic") == cfg.topic).agg(F.max("offset")).first()[0])
        return 0 if last is None else int(last) + 1
    return 0


def read_topic(spark: SparkSession, cfg: TopicConfig) -> DataFrame:
    """The topic's records as a batch DataFrame, key and value decoded as strings."""
    if cfg.bootstrap_servers:
        raw = spark.read.format("kafka").options(**consumer_options(cfg)).load()
        return decode_kafka(raw)
    return _only_topic(spark.read.schema(RECORD_SCHEMA).parquet(cfg.path), cfg)


def stream_topic(spark: SparkSession, cfg: TopicConfig, max_files_per_trigger: int | None = None) -> DataFrame:
    """The topic as a streaming DataFrame, from the earliest record."""
    if cfg.bootstrap_servers:
        raw = spark.readStream.format("kafka").options(**consumer_options(cfg)).load()
        return decode_kafka(raw)
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _only_topic(reader.parquet(cfg.path), cfg)


def _only_topic(df: DataFrame, cfg: TopicConfig) -> DataFrame:
    return df.filter(F.col("topic") == cfg.topic) if cfg.topic else df


def decode_kafka(raw: DataFrame) -> DataFrame:
    """Kafka connector rows -> the record layout, key and value as strings."""
    return raw.select("topic", "partition", "offset", F.col("key").cast("string").alias("key"),
                      F.col("value").cast("string").alias("value"), "timestamp")
