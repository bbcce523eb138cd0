"""Plan which areas to book so that each further one adds most new users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtally.functions.adlog import is_impression
from adtally.session import checkpoint_root
from adtally.sources.tables import read_table

#: How many further areas one pass over the users tries to settle.
LOOKAHEAD = 32


def _best_next(users: DataFrame, order: list[str]) -> list[tuple[str, int]]:
    """The best next area, and its new users, after none, the first, the first two, ... areas of ``order``.

    A user is new to an area as long as none of the areas chosen before reaches them.  So users are counted once per
    area and place in ``order`` of the first area that reaches them, and those counts answer for every beginning of ``order``.
    """
    places = F.transform("areas", lambda a: F.array_position(F.lit(order), a))
    first = F.coalesce(F.array_min(F.filter(places, lambda p: p > 0)), F.lit(len(order) + 1))
    counts = (users.select(F.explode("areas").alias("area_id"), first.alias("place"), "n")
              .groupBy("area_id", "place").agg(F.sum("n").alias("n")))
    chosen = F.explode(F.sequence(F.lit(0), F.col("place").cast("int") - 1)).alias("chosen")
    gains = counts.select("area_id", chosen, "n").groupBy("chosen", "area_id").agg(F.sum("n").alias("n"))
    best = gains.groupBy("chosen").agg(F.min(F.struct((-F.col("n")).alias("n"), "area_id")).alias("best"))
    return [(row.best.area_id, -row.best.n) for row in best.orderBy("chosen").collect()]


def reach_plan(events: DataFrame) -> DataFrame:
    """Areas in the order in which each adds most users not reached before, until none adds any.

    Returns ``(step, area_id, reach, new_users, cum_users, cum_share)``; ties go to the least ``area_id``.  Impressions without a user
    or area are left out.  Users seen in the same areas count as one row with a number, and each pass settles
    every step in which its guess of the order proves right, at least one.
    """
    spark = events.sparkSession
    checkpoint_root(spark)
    users = (events.where(is_impression(F.col("view_type")) & F.col("user_id").isNotNull() & F.col("area_id").isNotNull())
             .groupBy("user_id").agg(F.array_sort(F.collect_set("area_id")).alias("areas"))
             .groupBy("areas").agg(F.count(F.lit(1)).alias("n")).checkpoint())
    reach = users.select(F.explode("areas").alias("area_id"), "n").groupBy("area_id").agg(F.sum("n").alias("reach"))
    plan, left = [], users
    while True:
        gains = left.select(F.explode("areas").alias("area_id"), "n").groupBy("area_id").agg(F.sum("n").alias("n"))
        guess = [row.area_id for row in gains.orderBy(F.desc("n"), "area_id").limit(LOOKAHEAD).collect()]
        if not guess:
            break
        settled = []
        for place, best in enumerate(_best_next(left, guess)):
            settled.append(best)
            if place == len(guess) or best[0] != guess[place]:
                break
        plan += settled
        left = left.where(~F.arrays_overlap("areas", F.lit([area for area, _ in settled]))).checkpoint()
    steps = spark.createDataFrame([(k, *step) for k, step in enumerate(plan, 1)], "step int, area_id string, new_users long")
    so_far = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = F.sum("new_users").over(so_far)
    return steps.join(reach, "area_id").select(
        "step", "area_id", "reach", "new_users", cum.alias("cum_users"), (cum / F.lit(sum(n for _, n in plan) or 1)).alias("cum_share"))


def area_reach_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order in which to book areas for a campaign."""
    return reach_plan(read_table(spark, data_dir, "ad_timeline"))
