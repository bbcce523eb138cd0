"""Forecast each area's impressions for the coming days, with a range that holds most outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.adlog import date_to_day, day_to_date, is_impression
from adtally.plans.ad_reports import ad_events
from adtally.session import checkpoint_root

FIRST_DAY = "20240324"
#: Days that are forecast, and days before them that the forecast learns from.
AHEAD, HISTORY = 7, 28
#: Days after which hardly any line of a day is still to come.
LATE_DAYS = 3
#: Standard deviations on either side that hold 80% of a normal distribution.
SPREAD = 1.2816


def forecast_impressions(events: DataFrame, first_day: str = FIRST_DAY) -> DataFrame:
    """``(area_id, day, pv, pv_forecast, pv_low, pv_high)`` for seven days from ``first_day``.

    ``events`` has ``src_file``, ``area_id``, ``view_type`` and ``day``.  The forecast knows the files dated before
    ``first_day``; ``pv`` counts all files.  All areas share one weekly pattern and one
    linear trend, fitted to the daily totals; an area gets its share of them.  The range follows from how far the known days lie from
    the same fit.  An area whose known impressions all lie outside the last four weeks, or have no calendar day, is forecast at zero.
    """
    checkpoint_root(events.sparkSession)
    start = F.to_date(F.lit(first_day), "yyyyMMdd")
    file_day = F.regexp_extract("src_file", r"(?:^|/)ad_data_([0-9]{8})[^/]*\z", 1)
    file_date = day_to_date(file_day)
    counts = (events.where(is_impression(F.col("view_type")))
              .groupBy("area_id", "day", F.coalesce(file_date < start, F.lit(False)).alias("known"))
              .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("day") == file_day).alias("prompt"), F.min(file_date).alias("since"))
              .withColumn("date", day_to_date(F.col("day"))).checkpoint())
    known = counts.where("known")
    # Days before the first file hold only stragglers.
    since = F.greatest(known.select(F.min("since")).scalar(), F.date_sub(start, HISTORY))
    recent = known.where((F.col("date") >= since) & (F.col("date") < start))
    # The last days still lack late lines, so days are compared by the lines of their own file, raised by the usual share of late ones.
    settled = recent.where(F.col("date") < F.date_sub(start, LATE_DAYS))
    late = F.coalesce(settled.select(F.try_divide(F.sum("n"), F.sum("prompt"))).scalar(), F.lit(1.0))
    recent = recent.select("area_id", "date", (F.col("prompt") * late).alias("n")).where("n > 0")

    x, y = F.datediff("date", start), F.col("total")
    weekdays = (recent.groupBy("date").agg(F.sum("n").alias("total")).groupBy(F.weekday("date").alias("weekday"))
                .agg(F.avg(x).alias("x"), F.avg(y).alias("y"), F.count(F.lit(1)).alias("n"),
                     F.sum(x * x).alias("xx"), F.sum(x * y).alias("xy")))
    moves = F.sum(F.col("xx") - F.col("n") * F.col("x") * F.col("x"))
    # The daily growth, as a share of the weekday's average.
    trend = F.coalesce(F.try_divide(F.sum(F.col("xy") / F.col("y") - F.col("n") * F.col("x")), moves), F.lit(0.0))
    overall = weekdays.agg(trend.alias("trend"), F.avg("x").alias("mid"), F.avg("y").alias("level"))
    days = (overall.select("*", F.explode(F.sequence(since, F.date_add(start, AHEAD - 1))).alias("date"))
            .withColumn("weekday", F.weekday("date")).join(weekdays, "weekday", "left")
            # A weekday not seen yet is taken for an average one.
            .select("date", (F.coalesce("y", "level") * F.greatest(F.lit(0.0), 1 + F.col("trend") * (F.datediff("date", start) - F.coalesce("x", "mid")))).alias("total")))

    shares = recent.groupBy("area_id").agg(F.sum("n").alias("n"))
    share = F.coalesce(F.col("n") / recent.select(F.sum("n")).scalar(), F.lit(0.0))
    grid = (known.select("area_id").distinct().join(shares, "area_id", "left")
            .select("area_id", share.alias("share"), F.explode(F.sequence(since, F.date_add(start, AHEAD - 1))).alias("date"))
            .join(days, "date", "left").select("area_id", "date", (F.col("share") * F.coalesce("total", F.lit(0.0))).alias("fit")).checkpoint())
    # Independent events vary by the square root of their number.  What the known days vary beyond that is in proportion to the fit.
    past = grid.where(F.col("date") < start).join(recent, ["area_id", "date"], "left")
    beyond = F.pow(F.coalesce("n", F.lit(0.0)) - F.col("fit"), 2) - F.col("fit")
    wobble = F.greatest(F.coalesce(past.select(F.try_divide(F.sum(beyond), F.sum(F.col("fit") * F.col("fit")))).scalar(), F.lit(0.0)), F.lit(0.0))
    # A weekday's level rests on few weeks, which adds its own error to the forecast.
    margin = SPREAD * F.sqrt(F.col("fit") * (1 + 7 / HISTORY) + wobble * F.col("fit") * F.col("fit"))
    actual = counts.groupBy("area_id", "date").agg(F.sum("n").alias("pv"))
    return (grid.where(F.col("date") >= start).join(actual, ["area_id", "date"], "left")
            .select("area_id", date_to_day(F.col("date")).alias("day"), F.coalesce("pv", F.lit(0)).alias("pv"), F.col("fit").alias("pv_forecast"),
                    F.greatest(F.lit(0.0), F.col("fit") - margin).alias("pv_low"), (F.col("fit") + margin).alias("pv_high")))


def area_pv_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each area's impressions for the seven days from 24 March 2024, as forecast and as they came."""
    return forecast_impressions(ad_events(spark, data_dir, keep=["src_file"]))
