"""Frequent items from Spark's built-in frequent-items sketches.

Every task folds its share of the rows into one sketch of bounded size, and the
sketches are merged in two levels, so that no task merges those of the whole
cluster at once.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Groups in which the tasks' sketches are merged before the last merge.
MERGE_GROUPS = 64


def frequent_items(items: DataFrame, col: str, support: float, error: float) -> DataFrame:
    """Items occurring at least ``support * N`` times, with estimated counts.

    Every item with a true count of at least ``support * N`` is returned; no item below
    ``(support - error) * N`` is; each estimate is at most ``error * N`` above the truth and
    never below it.  NULL items do not count.  The items are read once, and memory per task is
    ``O(1 / error)``.
    """
    # A sketch over m slots, three quarters of them used, is off by at most 3.5 / m of all items.
    tracked = math.ceil(0.75 * 3.5 / (error / 2))
    reported = math.ceil(1 / (support - error)) + 1
    partial = (items.where(F.col(col).isNotNull())
               .groupBy((F.spark_partition_id() % MERGE_GROUPS).alias("part"))
               .agg(F.expr(f"approx_top_k_accumulate(`{col}`, {tracked})").alias("sketch"),
                    F.count(F.lit(1)).alias("n")))
    # Grouped by a constant, no rows give no sketch; an ungrouped aggregate would estimate from a null one.
    merged = partial.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {tracked})").alias("sketch"), F.sum("n").alias("n"))
    return (merged.select("n", F.expr(f"inline(approx_top_k_estimate(sketch, {reported}))"))
            .where(F.col("count") >= support * F.col("n"))
            .select("item", F.col("count").alias("cnt")))
