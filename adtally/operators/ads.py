"""Ad event operators: parsing, classification, counts, ratios and rankings.

All functions take and return DataFrames and use only built-in expressions,
so Catalyst prunes columns, pushes filters into the scan and fuses each stage
into generated code.  Aggregations are plain ``groupBy`` calls: Spark adds the
map-side partial aggregate (the combiner) on its own, so a hot area or day is
pre-summed in every task before the shuffle and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from adtally.functions.adlog import (click_flag, day_to_date, field, is_impression,
                                     is_valid_line, malformed_reason, pv_flag,
                                     split_fields)
from adtally.functions.distinct import approx_distinct
from adtally.functions.ratio import click_ratio, percent_text

EVENT_COLUMNS = ["area_id", "user_id", "view_type", "day"]
MALFORMED_MODES = ("fail", "drop")


def parse_log(lines: DataFrame, on_malformed: str = "fail", line_col: str = "line",
              keep: list[str] | None = None, observation: Observation | None = None) -> DataFrame:
    """Ad log lines -> events ``(*keep, area_id, user_id, view_type, day)``.

    ``on_malformed='fail'`` stops the job at the first malformed line;
    ``'drop'`` leaves such lines out (see :func:`quarantine`).  Fields keep
    their exact text; empty fields stay empty strings.  With ``observation``,
    the numbers of valid and malformed lines are recorded while the job runs,
    with no extra pass over the data.

    Validity is one anchored regular expression on the raw line, and the line
    is split once, in the final projection: a filter on the split fields would
    be pushed below the projection and split every line again.
    """
    if on_malformed not in MALFORMED_MODES:
        raise ValueError(f"on_malformed must be one of {MALFORMED_MODES}, got {on_malformed!r}")
    keep = [c for c in (keep if keep is not None else lines.columns) if c != line_col]
    line = F.col(line_col)
    df = lines
    if observation is not None:
        df = df.observe(observation,
                        F.count_if(is_valid_line(line)).alias("valid_lines"),
                        F.count_if(~is_valid_line(line)).alias("malformed_lines"))
    if on_malformed == "fail":
        # The check sits in a filter so that column pruning cannot remove it.
        df = df.filter(F.when(is_valid_line(line), F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("malformed ad log line ("),
                                   malformed_reason(split_fields(line)), F.lit("): "), line))))
    else:
        df = df.filter(is_valid_line(line))
    fields = F.col("__fields")
    return (df.select(*keep, split_fields(line).alias("__fields"))
            .select(*keep, *[field(fields, i).alias(name) for i, name in enumerate(EVENT_COLUMNS)]))


def quarantine(lines: DataFrame, line_col: str = "line", keep: list[str] | None = None) -> DataFrame:
    """Malformed lines with their reason: ``(*keep, line, reason)``.

    Together with :func:`parse_log` in ``'drop'`` mode this covers every input
    line exactly once.
    """
    keep = [c for c in (keep if keep is not None else lines.columns) if c != line_col]
    return (lines.filter(~is_valid_line(F.col(line_col)))
            .select(*keep, F.col(line_col),
                    malformed_reason(split_fields(F.col(line_col))).alias("reason")))


def impressions(events: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Impression events only (type exactly ``1``), projected to ``(*keep, day)``."""
    return events.filter(F.col("view_type") == "1").select(*(keep or []), "day")


def flag_events(events: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Each event with ``pv``/``click`` flags; a click is anything but type ``1``."""
    vt = F.col("view_type")
    return events.select(*(keep or []), "area_id", "day",
                         pv_flag(vt).alias("pv"), click_flag(vt).alias("click"))


def pv_click_aggs() -> list[Column]:
    """Aggregates ``pv`` (type exactly 1) and ``click`` (everything else)."""
    pv = F.count_if(is_impression(F.col("view_type")))
    return [pv.alias("pv"), (F.count(F.lit(1)) - pv).alias("click")]


def area_day_counts(events: DataFrame) -> DataFrame:
    """Impressions and clicks per (area_id, day), one pass, click-only groups kept."""
    return events.groupBy("area_id", "day").agg(*pv_click_aggs())


def with_click_ratio(counts: DataFrame, name: str = "click_ratio") -> DataFrame:
    """Add the click ratio double (infinite when ``pv = 0``)."""
    return counts.withColumn(name, click_ratio(F.col("click"), F.col("pv")))


def with_ratio_text(counts: DataFrame, name: str = "click_ratio") -> DataFrame:
    """Add the click ratio as report text, e.g. ``14.37%`` or ``Infinity%``."""
    return counts.withColumn(name, percent_text(click_ratio(F.col("click"), F.col("pv"))))


def ctr_report(events: DataFrame) -> DataFrame:
    """The click-through report ``(area_id, day, pv, click, click_ratio)``."""
    return with_ratio_text(area_day_counts(events))


def ctr_report_from_counts(counts: DataFrame) -> DataFrame:
    """The report from (area_id, day, pv, click) counts computed elsewhere."""
    return with_ratio_text(counts).select("area_id", "day", "pv", "click", "click_ratio")


def daily_events(events: DataFrame, day: str) -> DataFrame:
    """Events whose own day field equals ``day`` (a ``yyyyMMdd`` text)."""
    return events.filter(F.col("day") == F.lit(day))


def pv_by_day(events: DataFrame) -> DataFrame:
    """Impressions per day; a day with only clicks has no row."""
    return impressions(events).groupBy("day").agg(F.count(F.lit(1)).alias("pv"))


def rank_order(count_col: str = "pv", key_col: str = "day", ascending: bool = False) -> list[Column]:
    """Sort keys of the ranking: count in the given direction, ties by key bytes."""
    count = F.col(count_col).asc() if ascending else F.col(count_col).desc()
    return [count, F.col(key_col).asc()]


def rank_days(counts: DataFrame, ascending: bool = False) -> DataFrame:
    """All days ordered by impressions (highest first by default), ties by day."""
    return counts.orderBy(*rank_order("pv", "day", ascending))


def pv_rank_dense(counts: DataFrame) -> DataFrame:
    """Dense rank of days by impressions, descending; tied days share a rank.

    The ranking window covers one row per day, which stays small however much
    data feeds the counts.
    """
    w = Window.orderBy(F.col("pv").desc())
    return counts.withColumn("rank", F.dense_rank().over(w).cast("int"))


def ctr_by(events: DataFrame, key: str, distinct_of: str, distinct_name: str) -> DataFrame:
    """Impressions, clicks, ratio and a distinct count per one key column.

    The distinct count is taken in two steps (per key and value, then per key)
    so a hot key is still pre-aggregated in every task.
    """
    per_pair = events.groupBy(key, distinct_of).agg(*pv_click_aggs())
    return (per_pair.groupBy(key)
            .agg(F.sum("pv").alias("pv"), F.sum("click").alias("click"),
                 F.count(F.lit(1)).alias(distinct_name))
            .withColumn("click_ratio", click_ratio(F.col("click"), F.col("pv")))
            .select(key, "pv", "click", "click_ratio", distinct_name))


def ctr_rollup(events: DataFrame) -> DataFrame:
    """Report rows at four levels: area_day, area, day and all.

    ``rollup`` cannot express the day-only level, so this uses ``cube`` over
    the pre-summed (area, day) counts; ``grouping_id`` names the level, so a
    rolled-up NULL never merges with an empty area.
    """
    counts = area_day_counts(events)
    level = (F.when(F.grouping_id() == 0, "area_day").when(F.grouping_id() == 1, "area")
              .when(F.grouping_id() == 2, "day").otherwise("all"))
    return (counts.cube("area_id", "day")
            .agg(F.sum("pv").alias("pv"), F.sum("click").alias("click"), level.alias("level"))
            .transform(with_ratio_text)
            .select("level", "area_id", "day", "pv", "click", "click_ratio"))


def area_share_of_day(events: DataFrame) -> DataFrame:
    """Each area's share of the day's impressions (NULL when the day has none)."""
    counts = area_day_counts(events)
    day_pv = F.sum("pv").over(Window.partitionBy("day"))
    return (counts.withColumn("day_pv", day_pv)
            .withColumn("pv_share", F.try_divide(F.col("pv").cast("double"), F.col("day_pv")))
            .select("area_id", "day", "pv", "day_pv", "pv_share"))


def ctr_day_over_day(events: DataFrame) -> DataFrame:
    """Each area-day next to the same area on the previous calendar day.

    The window is per area over its day rows, which are already summed, so
    its size is the number of days, not the number of events.
    """
    counts = area_day_counts(events).withColumn("__d", day_to_date(F.col("day")))
    w = Window.partitionBy("area_id").orderBy(F.col("__d").asc_nulls_first())
    prev_d, prev_pv, prev_click = (F.lag("__d").over(w), F.lag("pv").over(w),
                                   F.lag("click").over(w))
    adjacent = prev_d == F.date_sub(F.col("__d"), 1)
    dated = F.col("__d").isNotNull()
    out = (counts
           .withColumn("prev_pv", F.when(dated, F.when(adjacent, prev_pv).otherwise(F.lit(0))))
           .withColumn("prev_click", F.when(dated, F.when(adjacent, prev_click).otherwise(F.lit(0)))))
    return (out.withColumn("prev_pv", F.col("prev_pv").cast("bigint"))
               .withColumn("prev_click", F.col("prev_click").cast("bigint"))
               .withColumn("pv_change", F.col("pv") - F.col("prev_pv"))
               .select("area_id", "day", "pv", "click", "prev_pv", "prev_click", "pv_change"))


def pv_running_total(events: DataFrame) -> DataFrame:
    """Cumulative impressions per area, day by day in day-text byte order."""
    w = (Window.partitionBy("area_id").orderBy("day")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (area_day_counts(events).withColumn("cum_pv", F.sum("pv").over(w))
            .select("area_id", "day", "pv", "cum_pv"))


def top_areas_per_day(events: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` areas with most impressions on each day, ties by area bytes.

    ``row_number() <= k`` lets Spark insert a per-task group limit before the
    shuffle, so only ``k`` rows per day and task travel.
    """
    w = Window.partitionBy("day").orderBy(F.col("pv").desc(), F.col("area_id").asc())
    return (area_day_counts(events).withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k)
            .select("day", F.col("rank").cast("int").alias("rank"), "area_id", "pv", "click"))


def ctr_anomalies(events: DataFrame) -> DataFrame:
    """Area-days with no impressions, or with more clicks than impressions."""
    reason = (F.when(F.col("pv") == 0, "no_impressions")
               .when(F.col("click") > F.col("pv"), "clicks_exceed_impressions"))
    return (area_day_counts(events).withColumn("reason", reason)
            .filter(F.col("reason").isNotNull()))


def ctr_quantiles(events: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Approximate p50/p90/p99 of the click ratio over area-days with impressions.

    ``percentile_approx`` keeps a bounded summary per task and merges them;
    its rank error is at most ``1 / accuracy`` of the group count.
    """
    ratios = (area_day_counts(events).filter(F.col("pv") > 0)
              .select(click_ratio(F.col("click"), F.col("pv")).alias("r")))
    q = F.percentile_approx("r", [0.5, 0.9, 0.99], accuracy)
    return (ratios.agg(F.count(F.lit(1)).alias("n_groups"), q.alias("__q"))
            .select("n_groups", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"),
                    F.col("__q")[2].alias("p99")))


def area_day_uv(events: DataFrame) -> DataFrame:
    """Distinct users and distinct clicking users per area and day.

    Users are first reduced to one row per (area, day, user) with a click
    flag, a shuffle keyed by the user as well, so a hot area is spread over
    many tasks before the final per-group count.
    """
    per_user = (events.groupBy("area_id", "day", "user_id")
                .agg(F.max(click_flag(F.col("view_type"))).alias("__clicked")))
    return per_user.groupBy("area_id", "day").agg(
        F.count(F.lit(1)).alias("uv"), F.sum("__clicked").cast("bigint").alias("click_uv"))


def area_day_uv_approx(events: DataFrame, lg_k: int = 16) -> DataFrame:
    """Estimated distinct users per area and day (HLL sketch)."""
    return events.groupBy("area_id", "day").agg(approx_distinct("user_id", lg_k).alias("uv_est"))


def user_day_activity(events: DataFrame) -> DataFrame:
    """Impressions, clicks and distinct areas per (user_id, day)."""
    per_area = events.groupBy("user_id", "day", "area_id").agg(*pv_click_aggs())
    return per_area.groupBy("user_id", "day").agg(
        F.sum("pv").alias("pv"), F.sum("click").alias("click"),
        F.count(F.lit(1)).alias("n_areas"))


def user_totals(events: DataFrame) -> DataFrame:
    """Per user: impressions and clicks over all days."""
    return events.groupBy("user_id").agg(*pv_click_aggs())


def user_history(events: DataFrame) -> DataFrame:
    """Per user: clicks, events, active days and first day.

    The least day is taken over one row per user and day: a minimum of text over the raw
    events would sort them all.
    """
    per_day = events.groupBy("user_id", "day").agg(*pv_click_aggs())
    return per_day.groupBy("user_id").agg(
        F.sum("click").alias("click"), F.sum(F.col("pv") + F.col("click")).alias("n_events"),
        F.count(F.lit(1)).alias("n_days"), F.min("day").alias("first_day"))


def top_clickers(events: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` users with most clicks, ties by user bytes; rank from 1.

    ``orderBy().limit()`` becomes a per-task top-k followed by one small merge.
    """
    top = (user_totals(events).filter(F.col("click") > 0)
           .orderBy(F.col("click").desc(), F.col("user_id").asc()).limit(k))
    w = Window.orderBy(F.col("click").desc(), F.col("user_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "user_id", "click", "pv")


def user_retention(events: DataFrame) -> DataFrame:
    """Users by first active day, with how many returned 1 and 7 days later.

    Only calendar days count.  The work is keyed by user: one row per active
    (user, day) - deduplicated before any date parsing - the user's first day
    by a window over those rows, then flags per user, then one row per cohort
    day.
    """
    pairs = events.groupBy("user_id", "day").agg(F.count(F.lit(1)).alias("__n"))
    # Tying the date parse to the aggregate's output keeps Catalyst from pushing
    # it below the aggregate, where it would run once per line.
    active = (pairs.select("user_id", F.when(F.col("__n") > 0, day_to_date(F.col("day"))).alias("d"))
              .filter(F.col("d").isNotNull()))
    first = F.min("d").over(Window.partitionBy("user_id"))
    per_user = (active.withColumn("cohort", first)
                .groupBy("user_id", "cohort")
                .agg(F.max((F.col("d") == F.date_add("cohort", 1)).cast("int")).alias("d1"),
                     F.max((F.col("d") == F.date_add("cohort", 7)).cast("int")).alias("d7")))
    return (per_user.groupBy("cohort")
            .agg(F.count(F.lit(1)).alias("n_users"), F.sum("d1").cast("bigint").alias("retained_d1"),
                 F.sum("d7").cast("bigint").alias("retained_d7"))
            .select(F.date_format("cohort", "yyyyMMdd").alias("cohort_day"),
                    "n_users", "retained_d1", "retained_d7"))


# Offsets are grouped into blocks of this many units for the adjacent-line
# comparison, so one large file is compared in many tasks.
OFFSET_BLOCK = 1 << 26


def adjacent_repeats(lines: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Per file: ``n_lines``, and ``n_adjacent_repeats`` lines equal to the line before.

    "Before" is by offset within the file.  A window over a whole file would
    put a large file in one task, so each file is cut into offset blocks: the
    previous line comes from a window inside the block, and the first line of
    a block takes the last line of the file's preceding non-empty block from a
    small per-block table.
    """
    rows = lines.select("src_file", "offset", "line",
                        F.floor(F.col("offset") / F.lit(block)).alias("__blk"))
    inner = Window.partitionBy("src_file", "__blk").orderBy("offset")
    rows = rows.withColumn("__prev", F.lag("line").over(inner))
    blocks = rows.groupBy("src_file", "__blk").agg(
        F.max_by("line", "offset").alias("__last"))
    carry = (blocks.withColumn("__carry", F.lag("__last").over(
        Window.partitionBy("src_file").orderBy("__blk")))
        .select("src_file", "__blk", "__carry"))
    rows = (rows.join(carry, ["src_file", "__blk"], "left")
            .withColumn("__prev", F.coalesce(F.col("__prev"), F.col("__carry"))))
    return rows.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("line") == F.col("__prev")).alias("n_adjacent_repeats"))


def duplicate_lines_by_file(lines: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Per file: lines, distinct line texts, and lines equal to the line before."""
    distinct = (lines.select("src_file", "line").distinct().groupBy("src_file")
                .agg(F.count(F.lit(1)).alias("n_distinct")))
    return (adjacent_repeats(lines, block).join(distinct, "src_file")
            .select("src_file", "n_lines", "n_distinct", "n_adjacent_repeats"))


def file_day(src_file: Column) -> Column:
    """The eight digits after ``ad_data_`` in a file's base name, NULL if absent."""
    return F.nullif(F.regexp_extract(src_file, r"ad_data_([0-9]{8})[^/]*\z", 1), F.lit(""))


def late_lines_by_file(events: DataFrame) -> DataFrame:
    """Per file: valid lines, dated lines, lines dated before / after the file's day.

    ``earliest_day`` is the least day among the late lines.  Day texts compare
    as bytes.  Lines are first counted per (file, day), so the pattern checks
    run once per distinct pair instead of once per line.
    """
    per_day = events.groupBy("src_file", "day").agg(F.count(F.lit(1)).alias("n"))
    fd = file_day(F.col("src_file"))
    dated = F.col("day").rlike(r"^[0-9]{8}\z")
    late = dated & (F.col("day") < F.col("file_day"))
    early = dated & (F.col("day") > F.col("file_day"))
    n = F.col("n")
    return (per_day.withColumn("file_day", fd)
            .groupBy("src_file", "file_day")
            .agg(F.sum(n).alias("n_valid"),
                 F.coalesce(F.sum(F.when(dated, n)), F.lit(0)).cast("bigint").alias("n_dated"),
                 F.coalesce(F.sum(F.when(late, n)), F.lit(0)).cast("bigint").alias("n_late"),
                 F.coalesce(F.sum(F.when(early, n)), F.lit(0)).cast("bigint").alias("n_early"),
                 F.min(F.when(late, F.col("day"))).alias("earliest_day")))


def area_week_ctr(events: DataFrame, days: int = 7) -> DataFrame:
    """Impressions, clicks and click ratio per area over a rolling window of calendar days.

    For each (area, day) with events and a ``yyyyMMdd`` day, the window covers
    that day and the ``days - 1`` calendar days before it.  The window runs
    over per-day counts, so its rows are days, not events.
    """
    counts = (area_day_counts(events).withColumn("__d", day_to_date(F.col("day")))
              .filter(F.col("__d").isNotNull())
              .withColumn("__n", F.unix_date(F.col("__d"))))
    w = Window.partitionBy("area_id").orderBy("__n").rangeBetween(-(days - 1), 0)
    return (counts.select("area_id", "day", F.sum("pv").over(w).alias("pv_7d"),
                          F.sum("click").over(w).alias("click_7d"))
            .withColumn("click_ratio_7d", click_ratio(F.col("click_7d"), F.col("pv_7d"))))


def collector_of(src_file: Column) -> Column:
    """The collector folder of a log file path (``collector-NNN``), NULL if absent."""
    return F.nullif(F.regexp_extract(src_file, r"(collector-[^/]+)/", 1), F.lit(""))


def collector_quality(lines: DataFrame) -> DataFrame:
    """Per collector and file day: lines, malformed lines, late lines and their shares.

    A late line is a valid line whose day is a ``yyyyMMdd`` text earlier than
    its file's day.  Lines are first counted per (file, validity, day) so the
    path patterns run once per group, not per line.
    """
    line = F.col("line")
    valid = is_valid_line(line)
    day = F.when(valid, field(split_fields(line), 3))
    per_file = (lines.groupBy("src_file", valid.alias("__valid"), day.alias("__day"))
                .agg(F.count(F.lit(1)).alias("__n")))
    late = (F.col("__valid") & F.col("__day").rlike(r"^[0-9]{8}\z")
            & (F.col("__day") < F.col("file_day")))
    n = F.col("__n")
    return (per_file.select(collector_of(F.col("src_file")).alias("collector"),
                            file_day(F.col("src_file")).alias("file_day"), "__valid", "__day", "__n")
            .groupBy("collector", "file_day")
            .agg(F.sum(n).alias("n_lines"),
                 F.coalesce(F.sum(F.when(~F.col("__valid"), n)), F.lit(0)).cast("bigint").alias("n_malformed"),
                 F.coalesce(F.sum(F.when(late, n)), F.lit(0)).cast("bigint").alias("n_late"))
            .withColumn("malformed_share", F.col("n_malformed") / F.col("n_lines"))
            .withColumn("late_share", F.col("n_late") / F.col("n_lines")))


def collector_duplicates(lines: DataFrame) -> DataFrame:
    """Per folder of collected files and file day: lines, and lines repeating the one before in their file."""
    folder = F.nullif(F.regexp_extract("src_file", r"([^/]+)/[^/]*\z", 1), F.lit(""))
    return (adjacent_repeats(lines)
            .groupBy(folder.alias("collector"), file_day(F.col("src_file")).alias("file_day"))
            .agg(F.sum("n_lines").alias("n_lines"), F.sum("n_adjacent_repeats").alias("n_repeats"))
            .withColumn("repeat_share", F.col("n_repeats") / F.col("n_lines")))


def reach_frequency(events: DataFrame) -> DataFrame:
    """Per day and number of impressions seen: the users who saw so many, and their clicks."""
    per_user = events.groupBy("day", "user_id").agg(*pv_click_aggs())
    return (per_user.groupBy("day", F.col("pv").alias("views"))
            .agg(F.count(F.lit(1)).alias("n_users"), F.sum("click").alias("click")))


def ctr_change_points(events: DataFrame, deviations: float = 3.0, days: int = 30) -> DataFrame:
    """Area-days whose click ratio is over ``deviations`` standard deviations from the area's trailing mean.

    The mean and sample deviation cover the ``days`` calendar days before, of which
    at least two must have impressions.  After equal ratios any other ratio is a change.
    """
    ratios = (with_click_ratio(area_day_counts(events).filter("pv > 0"))
              .withColumn("__n", F.unix_date(day_to_date(F.col("day")))).filter("__n IS NOT NULL"))
    before = Window.partitionBy("area_id").orderBy("__n").rangeBetween(-days, -1)
    r = F.col("click_ratio")
    # Equal ratios are compared as they are: their computed mean could differ in the last digit.
    equal = F.min(r).over(before) == F.max(r).over(before)
    return (ratios.withColumn("__days", F.count(r).over(before))
            .withColumn("mean_ratio", F.when(equal, F.min(r).over(before)).otherwise(F.avg(r).over(before)))
            .withColumn("sd_ratio", F.when(equal, 0.0).otherwise(F.stddev_samp(r).over(before)))
            .filter((F.col("__days") >= 2) & (F.abs(r - F.col("mean_ratio")) > deviations * F.col("sd_ratio")))
            .select("area_id", "day", "click_ratio", "mean_ratio", "sd_ratio"))
