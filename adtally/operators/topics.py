"""Operators over keyed message records ``(topic, partition, offset, key, value, timestamp)``.

A record is identified by ``(topic, partition, offset)``; a redelivered copy is
identical to its first delivery.  Message values carry the event time as
``<epoch milliseconds>---<key>``.  Times are computed from epoch numbers, so
results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtally.functions.distinct import approx_distinct

RECORD_KEY = ["topic", "partition", "offset"]
VALUE_SEPARATOR = "---"
MS_PER_HOUR = 3_600_000
US_PER_DAY = 86_400_000_000


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset).

    ``dropDuplicates`` keeps the first row of each key and is planned as a
    partial aggregate, so copies are removed inside each task before the
    shuffle.
    """
    return records.dropDuplicates(RECORD_KEY)


def distinct_values(records: DataFrame, *columns: str) -> DataFrame:
    """The given columns of each distinct record.

    Copies of a record are identical, so distinct rows of its key and the needed
    columns do, which Spark hashes instead of sorting whole records.
    """
    return records.select(*RECORD_KEY, *columns).distinct()


def value_parts(value: Column) -> tuple[Column, Column, Column]:
    """(valid, epoch ms, embedded key) of a ``<ms>---<key>`` value.

    The value splits at its first ``---``.  It is valid when the part before
    is one or more ASCII digits fitting a signed 64-bit integer.  The embedded
    key is the text after the separator, NULL without one.
    """
    at = F.instr(value, VALUE_SEPARATOR)
    has_sep = F.coalesce(at > 0, F.lit(False))
    head = F.substr(value, F.lit(1), at - 1)
    ms = F.when(has_sep & head.rlike(r"^[0-9]+\z"), head.try_cast("bigint"))
    embedded = F.when(has_sep, F.substr(value, at + F.lit(3)))
    return ms.isNotNull(), ms, embedded


def in_time_range(ms: Column) -> Column:
    """Whether an epoch-millisecond value fits a TIMESTAMP, which ends after about 292,000 years."""
    return ms.between(-9_223_372_036_854_775, 9_223_372_036_854_775)


def decode(records: DataFrame) -> DataFrame:
    """Decode each distinct record's value and check it against the record key."""
    valid, ms, embedded = value_parts(F.col("value"))
    return distinct_values(records, "key", "value").select(
        *RECORD_KEY, "key",
        F.when(valid & in_time_range(ms), F.timestamp_millis(ms)).alias("event_time"),
        embedded.alias("embedded_key"),
        F.coalesce(embedded == F.col("key"), F.lit(False)).alias("key_matches"),
        valid.alias("valid"))


def with_event_ms(records: DataFrame, name: str = "event_ms") -> DataFrame:
    """Add the event time in epoch ms from the value; NULL when the value is not valid."""
    _, ms, _ = value_parts(F.col("value"))
    return records.withColumn(name, ms)


def floor_div(n: Column, d: int) -> Column:
    """Integer division rounding down, exact for any BIGINT."""
    return ((n - F.pmod(n, F.lit(d))).cast("decimal(20,0)") / F.lit(d)).cast("bigint")


def epoch_ms(ts: Column) -> Column:
    """Whole epoch milliseconds of a timestamp (microseconds / 1000, rounded down)."""
    return floor_div(F.unix_micros(ts), 1000)


def hour_start(ms: Column) -> Column:
    """The UTC hour holding an epoch-millisecond time, as a TIMESTAMP; NULL beyond its range."""
    start = floor_div(ms, MS_PER_HOUR) * MS_PER_HOUR
    return F.when(in_time_range(ms), F.timestamp_millis(start))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(floor_div(F.unix_micros(ts), US_PER_DAY).cast("int"))


def key_hour_counts(records: DataFrame) -> DataFrame:
    """Records per key and UTC hour of event time; ``records`` holds no copies."""
    timed = with_event_ms(records).filter(F.col("key").isNotNull() & in_time_range(F.col("event_ms")))
    return (timed.groupBy("key", hour_start(F.col("event_ms")).alias("window_start"))
            .agg(F.count(F.lit(1)).alias("n_records")))


SESSION_GAP_MS = 30 * 60_000


def visit_slots(records: DataFrame) -> DataFrame:
    """First and last visit and number of visits per key and half hour; ``records`` holds no copies.

    Visits of one half hour always belong to one session, so a key with very many
    visits is reduced inside every task.  A visit has a key and a value of 1 to 14 digits (its epoch milliseconds), ``---``
    and any text.
    """
    visits = with_event_ms(records.filter(F.col("key").isNotNull() & F.col("value").rlike("^[0-9]{1,14}---")))
    return (visits.groupBy("key", floor_div(F.col("event_ms"), SESSION_GAP_MS).alias("slot"))
            .agg(F.min("event_ms").alias("first_ms"), F.max("event_ms").alias("last_ms"), F.count(F.lit(1)).alias("n_records")))


def sessions(slots: DataFrame) -> DataFrame:
    """Sessions per key, ended by more than 30 minutes without a visit, from :func:`visit_slots`."""
    in_order = Window.partitionBy("key").orderBy("slot")
    starts = F.coalesce(F.col("first_ms") - F.lag("last_ms").over(in_order) > SESSION_GAP_MS, F.lit(True))
    return (slots.withColumn("starts", starts.cast("int")).withColumn("session", F.sum("starts").over(in_order))
            .groupBy("key", "session").agg(F.min("first_ms").alias("first_ms"), F.max("last_ms").alias("last_ms"),
                                           F.sum("n_records").alias("n_records"))
            .select("key", F.timestamp_millis("first_ms").alias("session_start"),
                    F.timestamp_millis("last_ms").alias("session_end"), "n_records"))


def redeliveries(records: DataFrame) -> DataFrame:
    """Positions delivered more than once, with the number of copies."""
    return (records.groupBy(*RECORD_KEY).agg(F.count(F.lit(1)).cast("int").alias("copies"))
            .filter(F.col("copies") > 1))


def partition_summary(records: DataFrame) -> DataFrame:
    """Per topic partition: rows, records, offset range, missing offsets, time range.

    First one row per position (copies counted), then one row per partition,
    so a partition holding most of the data is summed in many tasks.
    """
    per_offset = records.groupBy(*RECORD_KEY).agg(
        F.count(F.lit(1)).alias("__rows"), F.min("timestamp").alias("__t0"),
        F.max("timestamp").alias("__t1"))
    return (per_offset.groupBy("topic", "partition").agg(
        F.sum("__rows").alias("n_rows"), F.count(F.lit(1)).alias("n_records"),
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.min("__t0").alias("first_ts"), F.max("__t1").alias("last_ts"))
        .withColumn("missing", F.col("max_offset") - F.col("min_offset") + 1 - F.col("n_records"))
        .select("topic", "partition", "n_rows", "n_records", "min_offset", "max_offset",
                "missing", "first_ts", "last_ts"))


def top_keys(records: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` keys with most distinct records per topic, ties by key bytes."""
    counts = (distinct_values(records.filter(F.col("key").isNotNull()), "key")
              .groupBy("topic", "key").agg(F.count(F.lit(1)).alias("n_records")))
    w = Window.partitionBy("topic").orderBy(F.col("n_records").desc(), F.col("key").asc())
    return (counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("topic", F.col("rank").cast("int").alias("rank"), "key", "n_records"))


def distinct_keys_approx(records: DataFrame, lg_k: int = 16) -> DataFrame:
    """Estimated distinct non-NULL keys per topic and UTC day (HLL sketch)."""
    return (records.filter(F.col("key").isNotNull())
            .groupBy("topic", utc_date(F.col("timestamp")).alias("day"))
            .agg(approx_distinct("key", lg_k).alias("n_keys_est")))


def delivery_delays(records: DataFrame) -> DataFrame:
    """Append time minus event time, in ms, for each distinct valid record."""
    valid, ms, _ = value_parts(F.col("value"))
    return (distinct_values(records, "value", "timestamp").filter(valid)
            .select("topic", (epoch_ms(F.col("timestamp")) - ms).alias("delay_ms")))


def delay_quantiles(records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p95/p99 delivery delay per topic (``percentile_approx``)."""
    q = F.percentile_approx("delay_ms", [0.5, 0.95, 0.99], accuracy)
    return (delivery_delays(records).groupBy("topic").agg(q.alias("__q"))
            .select("topic", F.col("__q")[0].alias("p50_ms"), F.col("__q")[1].alias("p95_ms"),
                    F.col("__q")[2].alias("p99_ms")))


def log_line(records: DataFrame) -> Column:
    """``partition = P, offset = O, key = K, value = V`` with NULL shown as ``null``."""
    return F.format_string("partition = %s, offset = %s, key = %s, value = %s",
                           F.col("partition").cast("string"), F.col("offset").cast("string"),
                           F.coalesce(F.col("key"), F.lit("null")),
                           F.coalesce(F.col("value"), F.lit("null")))


def encode_messages(rows: DataFrame, key: str = "ip", ts: str = "ts") -> DataFrame:
    """Rows -> ``(key, value)`` messages, value ``<epoch ms>---<key>``.

    Rows with a NULL key or time are not publishable and are filtered out;
    the epoch milliseconds are microseconds divided by 1000, rounded down.
    """
    k, t = F.col(key), F.col(ts)
    ms = epoch_ms(t)
    return (rows.filter(k.isNotNull() & t.isNotNull())
            .select(k.alias("key"), F.concat(ms.cast("string"), F.lit(VALUE_SEPARATOR), k).alias("value")))
