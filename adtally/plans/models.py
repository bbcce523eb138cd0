"""Models over ad events and user profiles, trained with Spark MLlib.

Both models train on all rows through MLlib's distributed optimisers
(tree-aggregated gradients for logistic regression, distributed k-means
iterations), never on a sample collected to the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.adlog import day_to_date, is_impression
from adtally.operators import ads, profiles as prof
from adtally.plans.ad_reports import ad_events
from adtally.sources.tables import read_table

# Share of events held out for evaluation, chosen by a hash of the event id.
TEST_SHARE = 0.2
# What the click model knows of an event: three categories, and numbers of the user's profile.
CATEGORIES = ["area_id", "weekday", "gender"]
NUMBERS = ["age", "age_missing", "score", "score_missing"]


def held_out() -> Column:
    """Whether an event, known by its file and offset, is kept for evaluation."""
    return F.abs(F.xxhash64("src_file", "offset")) % 1000 < int(TEST_SHARE * 1000)


def event_features(events: DataFrame, profiles: DataFrame) -> DataFrame:
    """The events with their weekday and the user's clean profile.

    Missing profile values become neutral numbers plus a 0/1 flag, so an event without a profile still scores.
    """
    clean = prof.profile_clean(profiles).select("user_id", "age", "gender", "score")
    return events.join(clean, "user_id", "left").select(
        *events.columns,
        F.coalesce(F.dayofweek(day_to_date(F.col("day"))), F.lit(0)).cast("string").alias("weekday"),
        F.coalesce(F.col("gender"), F.lit("unknown")).alias("gender"),
        F.coalesce(F.col("age"), F.lit(0)).cast("double").alias("age"),
        F.col("age").isNull().cast("double").alias("age_missing"),
        F.coalesce(F.col("score"), F.lit(0)).cast("double").alias("score"),
        F.col("score").isNull().cast("double").alias("score_missing"))


def click_pipeline() -> Pipeline:
    idx = [StringIndexer(inputCol=f"{c}_cat", outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORIES]
    enc = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORIES], outputCols=[f"{c}_vec" for c in CATEGORIES],
                        handleInvalid="keep")
    vec = VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORIES] + NUMBERS, outputCol="features")
    lr = LogisticRegression(maxIter=50, regParam=0.001, labelCol="label", featuresCol="features",
                            weightCol="weight")
    return Pipeline(stages=[*idx, enc, vec, lr])


def train_click_model(features: DataFrame) -> PipelineModel:
    """Fit the click model on the events not held out.

    Events that the model cannot tell apart are summed to one row, weighted by their clicks and impressions.  So the
    rows it goes through again and again are bounded by the values of the features, not by the log.
    """
    shown = F.count_if(is_impression(F.col("view_type")))
    outcomes = F.expr("stack(2, 1D, double(events - pv), 0D, double(pv)) AS (label, weight)")
    # Category values get a prefix: MLlib cannot name a feature after an empty string.
    named = [F.concat(F.lit("="), F.col(c)).alias(f"{c}_cat") for c in CATEGORIES]
    rows = (features.where(~held_out()).groupBy(*CATEGORIES, *NUMBERS)
            .agg(shown.alias("pv"), F.count(F.lit(1)).alias("events"))
            .select(*named, *NUMBERS, outcomes).where("weight > 0").cache())
    try:
        return click_pipeline().fit(rows)
    finally:
        rows.unpersist()


def click_probability(model: PipelineModel, features: DataFrame) -> DataFrame:
    """The events with their predicted click probability, ``p_click``.

    The logistic function is written with built-in expressions over the fitted coefficients.  Those of the category
    values come from small tables sent to every task, so that no event is moved or turned into a vector.
    """
    spark, lr = features.sparkSession, model.stages[-1]
    weights = [float(w) for w in lr.coefficients.toArray()]
    margin = F.lit(float(lr.intercept))
    for name, indexer in zip(CATEGORIES, model.stages):
        labels = indexer.labels
        levels = [(label[1:], w) for label, w in zip(labels, weights)]
        table = spark.createDataFrame(levels, f"{name} string, {name}_weight double")
        features = features.join(F.broadcast(table), name, "left")
        # The place after the last label stands for values not seen in training.
        margin = margin + F.coalesce(F.col(f"{name}_weight"), F.lit(weights[len(labels)]))
        weights = weights[len(labels) + 1:]
    for name, weight in zip(NUMBERS, weights, strict=True):
        margin = margin + F.col(name) * F.lit(weight)
    return features.withColumn("p_click", 1.0 / (1.0 + F.exp(-margin)))


def held_out_auc(scored: DataFrame) -> float:
    """Area under the ROC curve on the held-out events."""
    test = scored.filter(F.col("is_test")).select("label", F.col("p_click").alias("rawPrediction"))
    return BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                         metricName="areaUnderROC").evaluate(test)


def click_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 80% of the events, then score all events with a click probability."""
    events = ad_events(spark, data_dir, keep=["src_file", "offset"])
    features = event_features(events, read_table(spark, data_dir, "user_profile"))
    scored = click_probability(train_click_model(features), features)
    label = F.when(is_impression(F.col("view_type")), 0.0).otherwise(1.0)
    return scored.select("src_file", "offset", "user_id", "area_id", "day", label.alias("label"), "p_click",
                         held_out().alias("is_test"))


SEGMENTS = 5


def user_features(events: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per user: activity (events, click share, active days) and clean age and score."""
    clean = prof.profile_clean(profiles).select("user_id", "age", "score")
    return (ads.user_history(events).join(clean, "user_id", "left")
            .select("user_id", "n_events", "n_days",
                    (F.col("click") / F.col("n_events")).alias("click_share"),
                    F.col("age"), F.col("score"),
                    F.coalesce(F.col("age"), F.lit(0)).cast("double").alias("age_f"),
                    F.coalesce(F.col("score"), F.lit(0)).cast("double").alias("score_f"),
                    F.col("age").isNull().cast("double").alias("no_profile"),
                    F.log1p("n_events").alias("log_events")))


def segment_pipeline(k: int = SEGMENTS, seed: int = 7) -> Pipeline:
    vec = VectorAssembler(inputCols=["age_f", "score_f", "no_profile", "log_events", "click_share"],
                          outputCol="raw")
    scale = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    km = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment", maxIter=40)
    return Pipeline(stages=[vec, scale, km])


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users clustered by age, score and activity with k-means (k = 5)."""
    users = user_features(ad_events(spark, data_dir),
                          read_table(spark, data_dir, "user_profile")).cache()
    model = segment_pipeline().fit(users)
    return (model.transform(users)
            .select("user_id", F.col("segment").cast("int").alias("segment"), "n_events", "n_days",
                    "click_share", "age", "score"))
