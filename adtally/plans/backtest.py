"""Judge a click model as it would run: every day is scored by what earlier days taught.

The model adds up evidence.  Each trait of an event (its area, its weekday, the user's age, gender and score) shifts the
log-odds of a click by how much likelier clicks were among earlier events with that trait.  All it learns are counts
per trait and day, so one pass over the events trains the models of all days at once.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtally.functions.adlog import is_impression
from adtally.operators import profiles as prof
from adtally.operators.topics import utc_date
from adtally.session import checkpoint_root, scratch_path
from adtally.sources.tables import read_table

FIRST_DAY = "2024-03-15"
TRAITS = ["area", "weekday", "age", "gender", "score"]
#: Imagined events at the average click rate that every trait starts with, so that rare ones say little.
PRIOR_EVENTS = 50.0


def _band(value: Column, width: int) -> Column:
    return F.coalesce(F.floor(value / width).cast("string"), F.lit("none"))


def event_groups(events: DataFrame, profiles: DataFrame) -> DataFrame:
    """Clicks and events per day and combination of traits.

    Events are summed per user first, so very active users meet their profile as a few rows.
    """
    clicked = ~F.coalesce(is_impression(F.col("view_type")), F.lit(False))
    visits = (events.where("ts IS NOT NULL").groupBy("user_id", "area_id", utc_date(F.col("ts")).alias("date"))
              .agg(F.count_if(clicked).alias("clicks"), F.count(F.lit(1)).alias("events")))
    known = prof.profile_clean(profiles.where("user_id IS NOT NULL")).select(
        "user_id", _band(F.col("age"), 10).alias("age"), F.coalesce("gender", F.lit("none")).alias("gender"),
        _band(F.col("score"), 20).alias("score"))
    traits = [F.coalesce("area_id", F.lit("none")).alias("area"), F.dayofweek("date").cast("string").alias("weekday"),
              *[F.coalesce(c, F.lit("none")).alias(c) for c in ("age", "gender", "score")]]
    return visits.join(known, "user_id", "left").select("user_id", "area_id", "date", "clicks", "events", *traits)


def _log_odds(clicks: Column, events: Column) -> Column:
    return F.log(clicks / (events - clicks))


def day_models(groups: DataFrame) -> DataFrame:
    """What each trait adds to the log-odds of a click, per day, learned from earlier days only.

    Returns ``(date, trait, value, evidence)`` for the traits that the day's events have; the trait ``all``
    holds the log-odds of an average event.
    """
    named = [F.struct(F.lit(t).alias("trait"), F.col(t).alias("value")) for t in TRAITS]
    counts = (groups.select("date", "clicks", "events", F.explode(F.array(F.struct(F.lit("all").alias("trait"), F.lit("").alias("value")), *named)).alias("t"))
              .groupBy("date", "t").agg(F.sum("clicks").alias("clicks"), F.sum("events").alias("events")))
    earlier = Window.partitionBy("t").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    past = counts.select("date", "t.*", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in ("clicks", "events")])
    # Without any past, one event in ten is taken for a click.
    average = past.where("trait = 'all'").select("date", ((F.col("clicks") + 1) / (F.col("events") + 10)).alias("rate"))
    base = _log_odds(F.col("rate"), F.lit(1.0))
    shift = _log_odds(F.col("clicks") + PRIOR_EVENTS * F.col("rate"), F.col("events") + PRIOR_EVENTS) - base
    return past.join(average, "date").select(
        "date", "trait", "value", F.when(F.col("trait") == "all", base).otherwise(shift).alias("evidence"))


def backtest(events: DataFrame, profiles: DataFrame, first_day: str = FIRST_DAY) -> DataFrame:
    """Every event from ``first_day`` on, with the click probability that its day's model gives it.

    Returns ``(event_id, date, clicked, p_click)``.  Events without a time are left out.  A missing user, area or profile
    value is a trait of its own, so every event gets a score.
    """
    checkpoint_root(events.sparkSession)
    groups = event_groups(events, profiles).checkpoint()
    models = day_models(groups)
    scored = groups.where(F.col("date") >= F.lit(first_day).cast("date")).select("date", *TRAITS).distinct()
    scored = scored.join(models.where("trait = 'all'").select("date", F.col("evidence").alias("_all")), "date")
    for trait in TRAITS:
        known = models.where(F.col("trait") == trait).select("date", F.col("value").alias(trait), F.col("evidence").alias(f"_{trait}"))
        scored = scored.join(known, ["date", trait])
    total = sum((F.col(f"_{trait}") for trait in TRAITS), F.col("_all"))
    scored = scored.select("date", *TRAITS, (1 / (1 + F.exp(-total))).alias("p_click"))
    visits = (groups.join(scored, ["date", *TRAITS])
              .select(F.col("user_id").alias("_user"), F.col("area_id").alias("_area"), F.col("date").alias("_date"), "p_click"))
    timed = events.where("ts IS NOT NULL").withColumn("date", utc_date(F.col("ts"))).where(
        F.col("date") >= F.lit(first_day).cast("date"))
    clicked = ~F.coalesce(is_impression(F.col("view_type")), F.lit(False))
    same = (F.col("user_id").eqNullSafe(F.col("_user")) & F.col("area_id").eqNullSafe(F.col("_area")) & (F.col("date") == F.col("_date")))
    return timed.join(visits, same).select("event_id", "date", clicked.alias("clicked"), "p_click")


def daily_report(scored: DataFrame) -> DataFrame:
    """Per scored day: events, clicks, mean predicted probability and area under the ROC curve.

    The area is the chance that a click scores higher than an impression, ties counting half.  It is NULL on days with only one of both.
    """
    levels = scored.groupBy("date", "p_click").agg(F.count_if("clicked").alias("c"), F.count_if(~F.col("clicked")).alias("i"))
    below = Window.partitionBy("date").orderBy("p_click").rowsBetween(Window.unboundedPreceding, -1)
    won = F.col("c") * (F.coalesce(F.sum("i").over(below), F.lit(0)) + F.col("i") / 2)
    clicks, shown = F.sum("c"), F.sum("i")
    return (levels.withColumn("won", won).groupBy("date")
            .agg((clicks + shown).alias("events"), clicks.alias("clicks"),
                 (F.sum(F.col("p_click") * (F.col("c") + F.col("i"))) / (clicks + shown)).alias("mean_p_click"),
                 F.try_divide(F.sum("won"), clicks * shown).alias("auc")))


def click_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each day's events with a model of earlier days, and write the scores and a report per day."""
    root = scratch_path(spark, "click-model-backtest")
    scored = backtest(read_table(spark, data_dir, "ad_timeline"), read_table(spark, data_dir, "user_profile"))
    scored.write.parquet(os.path.join(root, "scores"))
    scored = spark.read.parquet(os.path.join(root, "scores"))
    daily_report(scored).coalesce(1).write.parquet(os.path.join(root, "report"))
    return scored.select("event_id", "clicked", "p_click")
