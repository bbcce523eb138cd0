"""Minimum-size batching per topic partition.

Records are held per (topic, partition) until at least ``size`` are waiting,
then all of them are released together as one batch.  Ten is a minimum, not a
batch size, and there is no timeout: a short tail waits for more records.

Two forms compute the same releases:

* :func:`start_min_batch` - a streaming job.  Each micro-batch brings one arrival
  wave or several.  Held records and per-partition release counters are small tables,
  versioned by batch id in the output folder, so held records survive a
  restart and a replayed batch recomputes exactly what it wrote before.  A
  partition with a flood of records is counted in parallel, never gathered in one task.
* :func:`replay_min_batch` - the same rule over a recorded topic whose rows
  carry their arrival wave, in one batch job.  Since the only state is a
  count below ``size``, releases depend only on the per-wave counts, so the
  sequential scan runs over one small row per (partition, wave).
"""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adtally.streaming.jobs import AVAILABLE_NOW
from adtally.streaming.sinks import batch_path

PART_KEY = ["topic", "partition"]
RECORD_COLUMNS = ["topic", "partition", "offset", "key", "value"]
RELEASED_COLUMNS = RECORD_COLUMNS + ["batch_no", "batch_size"]
HELD_SCHEMA = "topic string, partition int, offset long, key string, value string"
COUNTER_SCHEMA = "topic string, partition int, releases int"
MIN_BATCH = 10
#: The wave of rows held from earlier batches, before any other.
HELD_WAVE = -2**63


def _latest_version(spark: SparkSession, root: str, before: int) -> str | None:
    """Path of the newest ``batch_id=<n>`` folder under ``root`` with n < before.

    It is complete: a batch starts only after the one before it was written and recorded.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    best = None
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("batch_id="):
            n = int(name.split("=", 1)[1])
            if n < before and (best is None or n > best):
                best = n
    return None if best is None else batch_path(root, best)


def _load(spark: SparkSession, root: str, before: int, schema: str) -> DataFrame:
    found = _latest_version(spark, root, before)
    if found is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(found)


def _scan_waves(size: int):
    def scan(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("wave")
        out, pending, held, releases = [], [], 0, 0
        for wave, n in zip(pdf["wave"].tolist(), pdf["n"].tolist()):
            pending.append(wave)
            held += n
            if held >= size:
                releases += 1
                out.extend((w, releases, held) for w in pending)
                pending, held = [], 0
        res = pd.DataFrame(out, columns=["wave", "batch_no", "batch_size"])
        res.insert(0, "partition", pdf["partition"].iloc[0])
        res.insert(0, "topic", pdf["topic"].iloc[0])
        return res
    return scan


def with_releases(tagged: DataFrame, size: int = MIN_BATCH) -> DataFrame:
    """Rows with the release that takes them, ``batch_no`` and ``batch_size``, or NULL for rows still held.

    Rows of one ``wave`` arrive together, and waves are processed in ascending order per (topic, partition).
    Only the counts per wave are scanned one after the other.
    """
    per_wave = tagged.groupBy(*PART_KEY, "wave").agg(F.count(F.lit(1)).alias("n"))
    assigned = per_wave.groupBy(*PART_KEY).applyInPandas(
        _scan_waves(size),
        "topic string, partition int, wave " + per_wave.schema["wave"].dataType.simpleString()
        + ", batch_no int, batch_size int")
    return tagged.join(assigned, [*PART_KEY, "wave"], "left")


def min_batch_handler(output_dir: str, size: int = MIN_BATCH):
    """``foreachBatch`` handler: held rows meet the batch's waves, and full partitions release."""
    released_root = os.path.join(output_dir, "released")
    held_root = os.path.join(output_dir, "held")
    counters_root = os.path.join(output_dir, "counters")

    def handle(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        held = _load(spark, held_root, batch_id, HELD_SCHEMA).withColumn("wave", F.lit(HELD_WAVE))
        counters = _load(spark, counters_root, batch_id, COUNTER_SCHEMA)
        pool = with_releases(held.unionByName(df.select(*RECORD_COLUMNS, "wave")), size).persist()
        try:
            # Output first, state last: a failure in between replays this batch
            # from the previous state and rewrites the same folders.
            earlier = F.coalesce(F.col("releases"), F.lit(0))
            (pool.where("batch_no IS NOT NULL").join(counters, PART_KEY, "left")
             .withColumn("batch_no", (F.col("batch_no") + earlier).cast("int")).select(*RELEASED_COLUMNS)
             .write.mode("overwrite").parquet(batch_path(released_root, batch_id)))
            pool.where("batch_no IS NULL").select(*RECORD_COLUMNS).write.mode("overwrite").parquet(batch_path(held_root, batch_id))
            new = pool.groupBy(*PART_KEY).agg(F.max("batch_no").alias("new"))
            (counters.join(new, PART_KEY, "full").select(*PART_KEY, (earlier + F.coalesce("new", F.lit(0))).cast("int").alias("releases"))
             .write.mode("overwrite").parquet(batch_path(counters_root, batch_id)))
        finally:
            pool.unpersist()
    return handle


def start_min_batch(records: DataFrame, checkpoint_dir: str, output_dir: str, size: int = MIN_BATCH,
                    trigger: dict | None = None, wave: Column | None = None) -> StreamingQuery:
    """Hold records per topic partition until ``size`` are waiting, then release them.

    A micro-batch is one arrival wave, unless ``wave`` (BIGINT) tells the waves of a batch apart, as when a stream catches
    up on recorded hours.
    """
    tagged = records.withColumn("wave", F.lit(0).cast("long") if wave is None else wave)
    return (tagged.writeStream.foreachBatch(min_batch_handler(output_dir, size))
            .option("checkpointLocation", os.path.join(checkpoint_dir, "min-batch"))
            .trigger(**(trigger or AVAILABLE_NOW)).start())


def read_released(spark: SparkSession, output_dir: str) -> DataFrame:
    """Every released row with its partition's batch number and batch size."""
    root = os.path.join(output_dir, "released")
    schema = HELD_SCHEMA + ", batch_no int, batch_size int, batch_id long"
    return spark.read.schema(schema).parquet(root).select(*RELEASED_COLUMNS)


def replay_min_batch(records: DataFrame, wave_col: str, size: int = MIN_BATCH) -> DataFrame:
    """Releases of the minimum-batch rule over recorded rows tagged with their wave."""
    return (with_releases(records.withColumn("wave", F.col(wave_col)), size)
            .where("batch_no IS NOT NULL").select(*RELEASED_COLUMNS))
