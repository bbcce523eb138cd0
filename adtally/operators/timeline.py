"""Operators over timed ad events ``(event_id, ts, user_id, area_id, view_type)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtally.functions.adlog import date_to_day, is_impression
from adtally.operators.ads import pv_click_aggs
from adtally.operators.topics import epoch_ms, floor_div, utc_date

EVENT_SCHEMA = "event_id long, ts timestamp, user_id string, area_id string, view_type string"
BLOCK_MS = 3_600_000


def attribute_clicks(events: DataFrame, block_ms: int = BLOCK_MS) -> DataFrame:
    """Each click with the latest impression of the same user and area that is not after it.

    Returns ``(event_id, impression_id, delay_ms)``.  Of impressions with equal times the
    one with the greatest id counts.  A click without such an impression, or without a
    time, user or area, has NULLs.

    A very active user would fill one task, so time is cut into blocks.  The
    impression comes from the click's own block, or else from the user's last earlier
    block with one, which a small per-block table holds.
    """
    imp = F.coalesce(is_impression(F.col("view_type")), F.lit(False))
    located = F.col("ts").isNotNull() & F.col("user_id").isNotNull() & F.col("area_id").isNotNull()
    keys = ["user_id", "area_id"]
    rows = events.filter(located).select(
        "event_id", *keys, F.unix_micros("ts").alias("us"), imp.alias("imp"),
        floor_div(epoch_ms(F.col("ts")), block_ms).alias("block"))
    seen = F.when(F.col("imp"), F.struct("us", "event_id"))
    so_far = Window.partitionBy(*keys, "block").orderBy("us", F.desc("imp"), "event_id")
    clicks = (rows.withColumn("seen", F.last(seen, ignorenulls=True).over(
        so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow))).filter(~F.col("imp")))
    earlier = (Window.partitionBy(*keys).orderBy("block")
               .rowsBetween(Window.unboundedPreceding, -1))
    carried = (rows.groupBy(*keys, "block").agg(F.max(seen).alias("latest"))
               .select(*keys, "block", F.last("latest", ignorenulls=True).over(earlier).alias("carried")))
    found = F.coalesce("seen", "carried")
    tied = clicks.join(carried, [*keys, "block"], "left").select(
        "event_id", found["event_id"].alias("impression_id"),
        floor_div(F.col("us") - found["us"], 1000).alias("delay_ms"))
    rest = events.filter(~located & ~imp).select(
        "event_id", F.lit(None).cast("bigint").alias("impression_id"), F.lit(None).cast("bigint").alias("delay_ms"))
    return tied.unionByName(rest)


def user_day_areas(events: DataFrame) -> DataFrame:
    """Per user and UTC day, the distinct areas in the order in which they were first seen.

    Rows are reduced to one per (user, day, area) before any list is built, so a list is as long as
    the number of areas.  Equal times are ordered by event id.
    """
    first = (events.filter("ts IS NOT NULL AND user_id IS NOT NULL AND area_id IS NOT NULL")
             .groupBy("user_id", utc_date(F.col("ts")).alias("date"), "area_id")
             .agg(F.min(F.struct("ts", "event_id")).alias("first")))
    in_order = F.array_sort(F.collect_list(F.struct("first", "area_id")))
    return (first.groupBy("user_id", "date").agg(in_order.alias("seen"))
            .select("user_id", date_to_day(F.col("date")).alias("day"), F.col("seen.area_id").alias("areas")))


HOUR_US = 3_600_000_000
HISTORY_US = 168 * HOUR_US


def _with_history(rows: DataFrame, events: DataFrame, key: str, name: str, block_us: int, history_us: int) -> DataFrame:
    """Add what ``events`` tell about each row's ``key`` strictly before the row's time ``us``.

    Adds ``<name>_pv`` and ``<name>_click``, the counts over the last ``history_us`` (exactly that old included),
    and ``<name>_seen``, the time of the latest impression however old.

    An event adds one when it happens and takes it away when it grows too old, so every count is a running sum.
    Time is cut into blocks, each starting from the sums of all blocks before it, so no task holds a whole user or area.
    """
    shown = F.col("imp").cast("long")
    happen = events.select(key, "us", shown.alias("pv"), (1 - shown).alias("click"), F.when(F.col("imp"), F.col("us")).alias("seen"))
    expire = happen.select(key, (F.col("us") + history_us).alias("us"), (-F.col("pv")).alias("pv"),
                           (-F.col("click")).alias("click"), F.lit(None).cast("long").alias("seen"))
    block = floor_div(F.col("us"), block_us).alias("block")
    earlier = Window.partitionBy(key).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    start = (happen.unionByName(expire).groupBy(key, block)
             .agg(F.sum("pv").alias("pv"), F.sum("click").alias("click"), F.max("seen").alias("seen"))
             .select(key, "block", (F.col("block") * block_us - 1).alias("us"), F.sum("pv").over(earlier).alias("pv"),
                     F.sum("click").over(earlier).alias("click"), F.max("seen").over(earlier).alias("seen")))
    own = rows.select("*", block, shown.alias("pv"), (1 - shown).alias("click"),
                      F.when(F.col("imp"), F.col("us")).alias("seen"), F.lit(True).alias("own"))
    before = (Window.partitionBy(key, "block").orderBy("us").rangeBetween(Window.unboundedPreceding, -1))
    known = own.unionByName(expire.select("*", block), allowMissingColumns=True).unionByName(start, allowMissingColumns=True).select(
        *rows.columns, "own", F.coalesce(F.sum("pv").over(before), F.lit(0)).alias(f"{name}_pv"),
        F.coalesce(F.sum("click").over(before), F.lit(0)).alias(f"{name}_click"), F.max("seen").over(before).alias(f"{name}_seen"))
    return known.where("own").drop("own")


def click_features(events: DataFrame, history_us: int = HISTORY_US) -> DataFrame:
    """Each impression with what was known of its user and area just before it, and whether a click followed.

    Returns ``(event_id, clicked, user_pv, user_click, area_pv, area_click, since_view_ms)``.  Counts cover the last
    ``history_us`` microseconds.  Events without a time, user or area are left out; events at the same time do not
    see each other.  Only ``clicked`` looks ahead: it tells whether :func:`attribute_clicks` ties a click to the impression.
    """
    located = events.where("ts IS NOT NULL AND user_id IS NOT NULL AND area_id IS NOT NULL")
    rows = located.select("event_id", "user_id", "area_id", F.unix_micros("ts").alias("us"), is_impression(F.col("view_type")).alias("imp"))
    known = _with_history(rows, rows, "user_id", "user", HOUR_US, history_us)
    # An area has far more events than a user, so its blocks are shorter.
    known = _with_history(known, rows, "area_id", "area", HOUR_US // 60, history_us).where("imp")
    led = (attribute_clicks(located).where("impression_id IS NOT NULL")
           .select(F.col("impression_id").alias("event_id"), F.lit(True).alias("clicked")).distinct())
    return known.join(led, "event_id", "left").select(
        "event_id", F.coalesce("clicked", F.lit(False)).alias("clicked"), "user_pv", "user_click", "area_pv", "area_click",
        floor_div(F.col("us") - F.col("user_seen"), 1000).alias("since_view_ms"))


def user_totals(events: DataFrame) -> DataFrame:
    """Per user: first and last time, the latest event with an area, impressions and clicks.

    Returns ``(user_id, first_ts, last_ts, latest, pv, click)``, where ``latest`` holds ``ts``, ``event_id`` and ``area_id``
    and orders by them.  Rows of several sets of events combine by minimum, maximum and sum.  Events without a time or
    user are left out.
    """
    latest = F.max(F.when(F.col("area_id").isNotNull(), F.struct("ts", "event_id", "area_id")))
    return (events.where("ts IS NOT NULL AND user_id IS NOT NULL").groupBy("user_id")
            .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), latest.alias("latest"), *pv_click_aggs()))
