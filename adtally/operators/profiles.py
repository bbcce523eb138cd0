"""User profile cleaning and joins of ad events with profiles.

The raw dump can hold several rows per user.  Cleaning reduces it to one row
per user, so a join with the log is many-to-one.  Events are summed per user
first, which turns a few very heavy users into single rows before any join:
the join then moves one row per user, never the hot users' events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.functions.ratio import click_ratio
from adtally.operators.ads import user_history, user_totals

GENDERS = ("male", "female")
AGE_RANGE = (1, 120)
SCORE_RANGE = (0, 100)


def clean_gender(g: Column) -> Column:
    """Lower case with spaces and tabs trimmed, kept only if ``male``/``female``."""
    norm = F.lower(F.trim(g, F.lit(" \t")))
    return F.when(norm.isin(*GENDERS), norm)


def clean_profile_rows(profiles: DataFrame) -> DataFrame:
    """Row by row: odd genders, ages and scores become NULL."""
    return profiles.select(
        "user_id",
        F.when(F.col("age").between(*AGE_RANGE), F.col("age")).alias("age"),
        clean_gender(F.col("gender")).alias("gender"),
        F.when(F.col("score").between(*SCORE_RANGE), F.col("score")).alias("score"))


def _agreed(c: str) -> tuple[Column, Column]:
    lo, hi = F.min(c), F.max(c)
    return F.when(lo == hi, lo).alias(c), F.coalesce(lo != hi, F.lit(False))


def profile_clean(profiles: DataFrame) -> DataFrame:
    """One row per user: agreed attribute values, a conflict flag, the raw row count.

    An attribute keeps its value when all of the user's non-NULL cleaned
    values agree (min equals max), else it is NULL and the user is flagged.
    """
    # Genders are compared by position in GENDERS: a minimum of text would sort the rows.
    known = F.array(*map(F.lit, GENDERS))
    rows = clean_profile_rows(profiles).withColumn("gender", F.array_position(known, F.col("gender")))
    age, age_c = _agreed("age")
    gender, gender_c = _agreed("gender")
    score, score_c = _agreed("score")
    return (rows.groupBy("user_id")
            .agg(age, gender, score, (age_c | gender_c | score_c).alias("conflict"),
                 F.count(F.lit(1)).alias("n_rows"))
            .select("user_id", F.col("age").cast("int"), F.get(known, F.col("gender").cast("int") - 1).alias("gender"), F.col("score").cast("int"),
                    "conflict", "n_rows"))


def age_band(age: Column) -> Column:
    """``A-B`` with A the age rounded down to a multiple of 10 and B = A + 9."""
    lo = (F.floor(age / 10) * 10).cast("int")
    return F.when(age.isNotNull(), F.concat(lo.cast("string"), F.lit("-"),
                                            (lo + 9).cast("string"))).otherwise(F.lit("unknown"))


def ctr_by_profile(events: DataFrame, profiles: DataFrame, attribute: Column,
                   name: str) -> DataFrame:
    """Impressions, clicks, ratio and users per profile attribute value.

    ``attribute`` is an expression over the cleaned profile columns; users
    without a profile see it over NULLs.
    """
    per_user = user_totals(events).select("user_id", "pv", "click")
    clean = profile_clean(profiles).select("user_id", "age", "gender")
    joined = per_user.join(clean, "user_id", "left")
    return (joined.groupBy(attribute.alias(name))
            .agg(F.sum("pv").alias("pv"), F.sum("click").alias("click"),
                 F.count(F.lit(1)).alias("users"))
            .withColumn("click_ratio", click_ratio(F.col("click"), F.col("pv"))))


def ctr_by_gender(events: DataFrame, profiles: DataFrame) -> DataFrame:
    gender = F.coalesce(F.col("gender"), F.lit("unknown"))
    return (ctr_by_profile(events, profiles, gender, "gender")
            .select("gender", "pv", "click", "click_ratio", "users"))


def ctr_by_age_band(events: DataFrame, profiles: DataFrame) -> DataFrame:
    return (ctr_by_profile(events, profiles, age_band(F.col("age")), "age_band")
            .select("age_band", "pv", "click", "click_ratio"))


def users_without_profile(events: DataFrame, profiles: DataFrame) -> DataFrame:
    """Event users with no profile row at all, with event count and first day."""
    known = profiles.select("user_id").distinct()
    return (user_history(events).join(known, "user_id", "left_anti")
            .select("user_id", "n_events", "first_day"))
