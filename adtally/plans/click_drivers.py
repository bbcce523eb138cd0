"""What raises or lowers the click ratio: the factor of every area, weekday, age, gender and score, all else equal."""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.adlog import is_impression
from adtally.operators import profiles as prof
from adtally.operators.topics import utc_date
from adtally.session import checkpoint_root
from adtally.sources.tables import read_table

TRAITS = ["area", "weekday", "gender", "age", "score"]
#: Largest change of a coefficient at which the fit has settled, and the most steps it may take.
SETTLED, MAX_STEPS = 1e-10, 100


def trait_groups(events: DataFrame, profiles: DataFrame) -> DataFrame:
    """Clicks and events per combination of traits.

    Events are summed per user first, so a very active user meets the profile as a few rows.
    """
    shown = F.count_if(is_impression(F.col("view_type")))
    visits = (events.where("ts IS NOT NULL AND area_id IS NOT NULL")
              .groupBy("user_id", F.col("area_id").alias("area"), (F.weekday(utc_date(F.col("ts"))) + 1).cast("string").alias("weekday"))
              .agg((F.count(F.lit(1)) - shown).alias("clicks"), F.count(F.lit(1)).alias("events")))
    known = prof.profile_clean(profiles).select("user_id", "gender", *[prof.age_band(F.col(c)).alias(c) for c in ("age", "score")])
    missing = [F.coalesce(c, F.lit("unknown")).alias(c) for c in ("gender", "age", "score")]
    return (visits.join(known, "user_id", "left").select("area", "weekday", *missing, "clicks", "events")
            .groupBy(*TRAITS).agg(F.sum("clicks").alias("clicks"), F.sum("events").alias("events")))


def _slopes(groups: DataFrame, weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """The log-likelihood at ``weights``, its gradient and its curvature, summed over all groups in Spark.

    ``at`` holds the places of a group's levels in ``weights``.  Only pairs of levels that occur together come back.
    """
    known = F.lit([float(w) for w in weights])
    score = F.aggregate("at", F.lit(0.0), lambda total, place: total + F.get(known, place))
    chance = 1 / (1 + F.exp(-F.col("score")))
    pairs = [F.struct(F.get("at", F.lit(i)).alias("i"), F.get("at", F.lit(j)).alias("j"))
             for i, j in combinations_with_replacement(range(len(TRAITS) + 1), 2)]
    # ln(1 + e^x), written so that a large x does not overflow
    fit = F.col("clicks") * F.col("score") - F.col("events") * (F.greatest("score", F.lit(0.0)) + F.log1p(F.exp(-F.abs("score"))))
    sums = (groups.withColumn("score", score)
            .select(F.explode(F.array(*pairs)).alias("p"), fit.alias("fit"), (F.col("clicks") - F.col("events") * chance).alias("slope"),
                    (F.col("events") * chance * (1 - chance)).alias("bend"))
            .groupBy("p.i", "p.j").agg(F.sum("fit").alias("fit"), F.sum("slope").alias("slope"), F.sum("bend").alias("bend")).toPandas())
    i, j = sums["i"].to_numpy(), sums["j"].to_numpy()
    slope, bend = np.zeros(len(weights)), np.zeros((len(weights), len(weights)))
    slope[i[i == j]] = sums["slope"].to_numpy()[i == j]
    bend[i, j] = bend[j, i] = sums["bend"].to_numpy()
    return float(sums["fit"][(i == 0) & (j == 0)].sum()), slope, bend


def fit_levels(groups: DataFrame, start: float, n_levels: int) -> np.ndarray:
    """The intercept and the coefficient of every level that best explain the clicks.

    Minimises the negative log-likelihood plus half the sum of squares of all coefficients but the intercept, by Newton's
    method.  A step that would make the fit worse is halved.
    """
    penalty = np.append(0.0, np.ones(n_levels))
    weights = np.append(start, np.zeros(n_levels))
    best, step = -np.inf, np.zeros(n_levels + 1)
    for _ in range(MAX_STEPS):
        fit, slope, bend = _slopes(groups, weights + step)
        value = fit - (penalty * (weights + step) ** 2).sum() / 2
        if value < best - 1e-9 * abs(best):
            step = step / 2
            continue
        weights, best = weights + step, value
        step = np.linalg.solve(bend + np.diag(penalty), slope - penalty * weights)
        if np.abs(step).max() < SETTLED:
            return weights + step
    raise RuntimeError(f"the coefficients did not settle within {MAX_STEPS} steps")


def click_drivers(events: DataFrame, profiles: DataFrame) -> DataFrame:
    """``(trait, level, n_events, effect)``: the factor that each level puts on clicks per impression.

    An event has one level of each trait; a user without a known value has the level ``unknown``.  The effects of one trait multiply to 1.
    Without both clicks and impressions there is nothing to compare and no row.  Spark sums the events of every combination and, in
    each step, the slopes; the driver holds one number per pair of levels, so this suits up to a few thousand levels.
    """
    spark = events.sparkSession
    checkpoint_root(spark)
    groups = trait_groups(events, profiles).checkpoint()
    named = F.explode(F.array(*[F.struct(F.lit(t).alias("trait"), F.col(t).alias("level")) for t in TRAITS]))
    levels = groups.select(named.alias("t"), "events").groupBy("t.trait", "t.level").agg(F.sum("events").alias("n_events"))
    levels = levels.orderBy("trait", "level").toPandas()
    clicks, total = groups.agg(F.sum("clicks"), F.sum("events")).first()
    effects = []
    if clicks and clicks < total:
        levels["place"] = range(1, len(levels) + 1)
        placed, places = groups, [F.lit(0)]
        for trait in TRAITS:
            mine = levels[levels["trait"] == trait]
            known = spark.createDataFrame(list(zip(mine["level"], mine["place"].tolist())), f"{trait} string, _{trait} int")
            placed, places = placed.join(known, trait), [*places, F.col(f"_{trait}")]
        placed = placed.select(F.array(*places).alias("at"), "clicks", "events").checkpoint()
        weights = fit_levels(placed, float(np.log(clicks / (total - clicks))), len(levels))
        effects = list(zip(levels["trait"], levels["level"], levels["n_events"].tolist(), np.exp(weights[1:]).tolist()))
    return spark.createDataFrame(effects, "trait string, level string, n_events long, effect double")


def click_ratio_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much area, weekday, age, gender and score each change the click ratio."""
    return click_drivers(read_table(spark, data_dir, "ad_timeline"), read_table(spark, data_dir, "user_profile"))
