"""Whole jobs: read files or tables, compute, write results.

Every job checks its paths before it writes: inputs must exist, and an output
may not equal or lie inside an input.  Only then does Spark's save mode
replace earlier output, so a refused job leaves the disk as it was.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtally.functions.adlog import field, is_valid_line, split_fields
from adtally.operators import ads, words
from adtally.session import checkpoint_root, scratch_path
from adtally.sources.paths import check_apart, check_output, delete, exists
from adtally.sources.sinks import write_tsv, write_tuples
from adtally.sources.text import read_counts, read_lines, with_line_positions

REPORT_COLUMNS = ["area_id", "day", "pv", "click", "click_ratio"]
REPORT_SCHEMA = T.StructType([
    T.StructField("area_id", T.StringType()), T.StructField("pv", T.LongType()),
    T.StructField("click", T.LongType()), T.StructField("click_ratio", T.StringType()),
    T.StructField("day", T.StringType())])


def ctr_report_job(spark: SparkSession, inputs: list[str], output: str,
                   mode: str = "errorifexists", on_malformed: str = "fail",
                   glob: str | None = None, key_ordered: bool = False) -> dict:
    """Log files -> ``area<TAB>day<TAB>pv<TAB>click<TAB>ratio%`` report lines.

    With ``key_ordered`` the report is one file ordered by area then day
    bytes.  Returns the numbers of valid and malformed lines seen.
    """
    check_output(spark, inputs, output)
    seen = Observation("ad_log_lines")
    events = ads.parse_log(read_lines(spark, inputs, glob=glob, keep_cr=True), on_malformed=on_malformed,
                           keep=[], observation=seen)
    report = ads.ctr_report(events).select(*REPORT_COLUMNS)
    if key_ordered:
        write_tsv(report, output, mode=mode, order_by=["area_id", "day"], single_file=True)
    else:
        write_tsv(report, output, mode=mode, sort_within_files=["area_id", "day"])
    try:
        return seen.get
    except Py4JJavaError:  # an empty report lets Spark drop the node that counts
        lines = read_lines(spark, inputs, glob=glob, keep_cr=True)
        return {"valid_lines": 0, "malformed_lines": ads.quarantine(lines, keep=[]).count()}


def read_ordered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of written text files with their 1-based position in file order."""
    lines = read_lines(spark, path, with_source=True, lf_only=True)
    return with_line_positions(lines).select("pos", "line")


def target_day(run_date: str | dt.date) -> str:
    """The day a daily run reports on: the day before ``run_date``, as ``yyyyMMdd``."""
    if isinstance(run_date, str):
        run_date = dt.date.fromisoformat(run_date)
    return (run_date - dt.timedelta(days=1)).strftime("%Y%m%d")


def write_day_partitions(report: DataFrame, root: str) -> None:
    """Write report rows under ``root/day=<day>/``, replacing only those days."""
    (report.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(root))


def read_day_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Report partitions read back with ``day`` kept as text."""
    return spark.read.schema(REPORT_SCHEMA).parquet(root).where("pv IS NOT NULL").select(*REPORT_COLUMNS)


def daily_report_job(events: DataFrame, root: str, run_date: str | dt.date) -> str:
    """Report the day before ``run_date`` into that day's partition only.

    The day comes from each event's own day field, so late lines in later
    files count.  Rerunning for the same date replaces that partition and
    leaves other days as they were, also when the day has no events any more.  Returns the reported day.
    """
    day = target_day(run_date)
    report = ads.ctr_report(ads.daily_events(events, day)).select(*REPORT_COLUMNS)
    report.drop("day").write.mode("overwrite").parquet(f"{root.rstrip('/')}/day={day}")
    return day


def is_file_named(src_file: F.Column, name: str) -> F.Column:
    """True when the path's base name is exactly ``name`` (plain string tests, no pattern)."""
    return (src_file == F.lit(name)) | src_file.endswith("/" + name)


def restate_job(lines: DataFrame, root: str, run_date: str | dt.date) -> DataFrame:
    """Report the new day's files and restate every day their lines touch.

    New files are those named ``ad_data_<day>.txt`` for the day before
    ``run_date``.  Each day named by a valid line in them is recomputed over
    all files and its partition replaced; other partitions stay.  Returns the
    affected days (lazily, as a DataFrame).

    One scan does it: the (area, day) counts carry a flag saying whether any
    of their lines came from a new file, and a window over the day's area rows
    (already aggregated, so small) spreads that flag to the whole day.
    """
    day = target_day(run_date)
    events = ads.parse_log(lines, on_malformed="drop", keep=["src_file"])
    is_new = is_file_named(F.col("src_file"), f"ad_data_{day}.txt")
    counts = (events.withColumn("__new", is_new.cast("int"))
              .groupBy("area_id", "day")
              .agg(*ads.pv_click_aggs(), F.max("__new").alias("__new")))
    touched = F.max("__new").over(Window.partitionBy("day"))
    restated = counts.withColumn("__touched", touched).filter(F.col("__touched") == 1).drop(
        "__new", "__touched")
    write_day_partitions(ads.ctr_report_from_counts(restated), root)
    return restated.select("day").distinct()


def restate_from_table(new_lines: DataFrame, table_root: str, quarantine_root: str,
                       report_root: str, run_date: str | dt.date) -> DataFrame:
    """The restating daily run over the day-partitioned event table.

    The new day's files are loaded into the table, and every day that they name, or that an earlier version of
    them named, is reported anew (see :func:`load_and_report`).  Returns those days.
    """
    day = target_day(run_date)
    new_lines = new_lines.filter(is_file_named(F.col("src_file"), f"ad_data_{day}.txt"))
    return load_and_report(new_lines, table_root, quarantine_root, report_root)[0]


def load_and_report(lines: DataFrame, table_root: str, quarantine_root: str,
                    report_root: str) -> tuple[DataFrame, DataFrame]:
    """Load whole log files into the event table and report anew every day that this can change.

    These are the days named by the new lines and by the lines they replace.  Only their partitions
    of the table are read, so the work grows with the days touched, not with the history kept: the first and last
    day bound the partitions while Spark plans, and a join leaves out those between.  A day that loses all its
    events is left with one row of nulls in the report, which :func:`read_day_partitions` leaves out.

    The affected days are noted beside the report until it is written, so a run after a stop
    reports them too.  Returns the affected days, and the report figures
    that changed: ``(area_id, day, old_pv, old_click, pv, click)``, 0 where there are none.
    """
    with _lines_to_load(lines) as lines:
        return _load_and_report(lines, table_root, quarantine_root, report_root)


def _load_and_report(lines: DataFrame, table_root: str, quarantine_root: str,
                     report_root: str) -> tuple[DataFrame, DataFrame]:
    spark = lines.sparkSession
    pending = f"{report_root.rstrip('/')}/_pending_days"  # readers of the report skip names with an underscore
    contents = _contents(lines)
    files = _files(contents)
    affected = contents.where("valid").select("day")
    if exists(spark, table_root):
        affected = affected.union(_of_file_days(spark, table_root, EVENT_TABLE_SCHEMA, files)
                                  .join(files, ["file_day", "src_file"], "left_semi").select("day"))
    if exists(spark, pending):
        affected = affected.union(spark.read.schema("day string").parquet(pending))
    affected = affected.distinct().checkpoint()
    old = spark.createDataFrame([], REPORT_SCHEMA)
    if exists(spark, report_root):
        old = read_day_partitions(spark, report_root).join(affected, "day", "left_semi").checkpoint()
    affected.write.mode("overwrite").parquet(pending)

    _load(lines, contents, files, table_root, quarantine_root)
    first, last = affected.agg(F.min("day"), F.max("day")).first()
    events = read_event_table(spark, table_root).filter(F.col("day").between(F.lit(first), F.lit(last)))
    # Counted before the join, which then moves one row per area and day instead of every event.
    counts = ads.area_day_counts(events).join(affected, "day", "left_semi")
    report = ads.ctr_report_from_counts(counts).checkpoint()
    emptied = old.select("day").distinct().join(report, "day", "left_anti")
    write_day_partitions(report.unionByName(emptied, allowMissingColumns=True), report_root)
    affected.limit(0).write.mode("overwrite").parquet(pending)

    figures = [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("old_pv", "old_click", "pv", "click")]
    changed = (old.select("area_id", "day", F.col("pv").alias("old_pv"), F.col("click").alias("old_click"))
               .join(report.drop("click_ratio"), ["area_id", "day"], "full").select("area_id", "day", *figures)
               .where("old_pv <> pv OR old_click <> click"))
    return affected, changed


def reload_ad_log(corrected: DataFrame, table_root: str, quarantine_root: str, report_root: str) -> DataFrame:
    """Load corrected versions of log files over what the event table holds of them, and update the report.

    ``corrected`` has ``(src_file, version, offset, line)``, each version being a whole file.  The highest version
    of a file counts, also if it was loaded before: the versions loaded are kept beside the event table, so
    versions may come twice or out of order.  Returns the report figures that changed, as
    :func:`load_and_report` does.
    """
    spark = corrected.sparkSession
    checkpoint_root(spark)
    register = f"{table_root.rstrip('/')}/_file_versions"
    versions = corrected.groupBy("src_file").agg(F.max("version").alias("version"))
    known = spark.createDataFrame([], versions.schema)
    if exists(spark, register):
        known = spark.read.schema(versions.schema).parquet(register)
    newer = (versions.join(known.withColumnRenamed("version", "loaded"), "src_file", "left")
             .where("loaded IS NULL OR version > loaded").drop("loaded").checkpoint())
    merged = known.join(newer, "src_file", "left_anti").unionByName(newer).checkpoint()
    lines = corrected.join(F.broadcast(newer), ["src_file", "version"], "left_semi")
    _, changed = load_and_report(lines, table_root, quarantine_root, report_root)
    merged.write.mode("overwrite").parquet(register)
    return changed


def daily_ranking_job(events: DataFrame, counts_dir: str, ranked_dir: str,
                      ascending: bool = False, mode: str = "errorifexists") -> None:
    """Two stages: save ``day<TAB>pv`` counts, then read them back and rank them.

    The second stage parses the saved counts strictly (a bad count fails the
    job) and writes every day in one file, ordered by impressions, ties by
    day.  An exception in the first stage stops the job before the second.
    """
    check_apart(events.sparkSession, counts_dir, ranked_dir)
    write_tsv(ads.pv_by_day(events), counts_dir, mode=mode)
    counts = read_counts(spark=events.sparkSession, paths=counts_dir, on_invalid="fail",
                         key="day", count="pv")
    write_tsv(counts, ranked_dir, mode=mode, order_by=ads.rank_order("pv", "day", ascending),
              single_file=True)


def read_ranked(spark: SparkSession, ranked_dir: str, key: str = "day",
                count: str = "pv") -> DataFrame:
    """A ranked ``key<TAB>count`` file read back as ``(key, count, pos)``."""
    lines = read_ordered_lines(spark, ranked_dir)
    f = F.split(F.col("line"), "\t", -1)
    return lines.select(F.get(f, 0).alias(key), F.get(f, 1).cast("bigint").alias(count), "pos")


def word_count_job(spark: SparkSession, inputs: list[str], output: str,
                   mode: str = "overwrite", glob: str | None = None) -> None:
    """Whitespace word count of text files -> ``word<TAB>cnt`` lines.

    Rerunnable: earlier output at ``output`` is replaced, after checking that
    the inputs exist and that ``output`` cannot destroy them.  Each part file
    is ordered by word bytes.
    """
    check_output(spark, inputs, output)
    counts = words.word_count(read_lines(spark, inputs, glob=glob), "whitespace")
    write_tsv(counts, output, mode=mode, sort_within_files=["word"])


def word_count_space_job(spark: SparkSession, inputs: list[str], output: str,
                         mode: str = "errorifexists") -> None:
    """Single-space word count of text files -> unordered ``(word,cnt)`` lines."""
    check_output(spark, inputs, output)
    write_tuples(words.word_count(read_lines(spark, inputs, keep_cr=True), "space"), output, mode=mode)


INGEST_KEY = ["src_file", "offset"]
EVENT_TABLE_SCHEMA = ("src_file string, offset long, area_id string, user_id string, view_type string, "
                      "is_impression boolean, day string, file_day string")
QUARANTINE_SCHEMA = "src_file string, offset long, line string, reason string, file_day string"


@contextmanager
def _lines_to_load(lines: DataFrame) -> Iterator[DataFrame]:
    """One line per file and offset, with its file's day.  Of several texts given for one offset, the greatest is taken.

    Lines hardly ever repeat, so a hash of each line's place is compared first, which moves far less than
    the lines.  Only if places repeat are the lines grouped, into a new folder that is deleted in the end.
    """
    spark = lines.sparkSession
    checkpoint_root(spark)
    lines = lines.select(*INGEST_KEY, "line")
    places = lines.select(F.xxhash64(*INGEST_KEY).alias("place")).repartition("place")
    if not places.groupBy("place").count().where("count > 1").count():
        yield _with_file_day(lines)
        return
    # Dealt out before they are grouped: merging them beforehand would sort all lines of a task for few repeats.
    rows = _with_file_day(lines.repartition(*INGEST_KEY).groupBy(*INGEST_KEY).agg(F.max("line").alias("line")))
    folder = scratch_path(spark, "log-lines")
    try:
        rows.write.option("compression", "zstd").parquet(folder)
        yield spark.read.schema(rows.schema).parquet(folder)
    finally:
        delete(spark, folder)


def _with_file_day(rows: DataFrame) -> DataFrame:
    """Adds the day in the name of a row's file, ``ad_data_<day>.txt``; ``other`` for other names."""
    found = F.regexp_extract("src_file", r"ad_data_([0-9]+)\.txt$", 1)
    return rows.withColumn("file_day", F.when(found != "", found).otherwise("other"))


def _contents(lines: DataFrame) -> DataFrame:
    """``(src_file, valid, day, file_day)``: the days that each file's events name, all listed in one pass over the lines.

    Malformed lines are not valid and have no day, so a file has one row for all of them.
    """
    checked = lines.select("src_file", "line", is_valid_line(F.col("line")).alias("valid"))
    day = field(split_fields(F.col("line")), ads.EVENT_COLUMNS.index("day"))
    return _with_file_day(checked.select("src_file", "valid", F.when(F.col("valid"), day).alias("day")).distinct()).checkpoint()


def _files(contents: DataFrame) -> DataFrame:
    """The files of ``contents``, one row each: sent to the tasks, so that a table's rows stay where they are."""
    return F.broadcast(contents.select("file_day", "src_file").distinct().checkpoint())


def _of_file_days(spark: SparkSession, root: str, schema: str, loaded: DataFrame) -> DataFrame:
    """The rows of a partitioned table whose file day ``loaded`` names."""
    first, last = loaded.agg(F.min("file_day"), F.max("file_day")).first()
    return (spark.read.schema(schema).parquet(root).where(F.col("file_day").between(F.lit(first), F.lit(last)))
            .join(F.broadcast(loaded.select("file_day").distinct()), "file_day", "left_semi"))


def _replace_rows(new: DataFrame, filled: DataFrame, loaded: DataFrame, root: str, schema: str,
                  partition_by: list[str]) -> None:
    """Write ``new`` into a partitioned Parquet table in place of the rows that ``loaded`` names.

    ``filled`` lists the partitions that ``new`` has rows for.  ``loaded`` has the file day and the file, or the file and
    offset, of the rows to replace.  Only partitions of the loaded file days are read and written: their first and last day
    bound the scan while Spark plans.  Spark writes beside the table and swaps whole partitions at
    the end, so it may read what it replaces.  A partition that loses all its
    rows is left with one row of nulls, which the read functions leave out.
    """
    spark = new.sparkSession
    rows = new
    if exists(spark, root):
        old = _of_file_days(spark, root, schema, loaded)
        rows = old.join(loaded, loaded.columns, "left_anti").where("src_file IS NOT NULL").unionByName(new)
        kept = F.count_if(F.col("replaced").isNull() & F.col("src_file").isNotNull())
        emptied = (old.join(loaded.withColumn("replaced", F.lit(True)), loaded.columns, "left")
                   .groupBy(*partition_by).agg(kept.alias("kept")).where("kept = 0").drop("kept")
                   .join(filled, partition_by, "left_anti"))
        rows = rows.unionByName(emptied, allowMissingColumns=True)
    (rows.hint("rebalance", *[F.col(c) for c in partition_by]).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(root))


def ingest_ad_log(lines: DataFrame, table_root: str, quarantine_root: str, whole_files: bool = True) -> None:
    """Load log lines ``(src_file, offset, line)`` into a typed event table.

    Events go to ``table_root``, partitioned by their day and their file's day; malformed lines go
    to ``quarantine_root`` with their reason.  The lines replace what both tables hold of their files, so a
    corrected file can be loaded over the first version: changed, removed and repaired lines all count as they now are.
    With ``whole_files=False``, for files that arrive in pieces, they replace only lines at the same offsets.
    Of several texts given for one offset, the greatest is taken.
    """
    with _lines_to_load(lines) as lines:
        contents = _contents(lines)
        loaded = _files(contents) if whole_files else lines.select("file_day", *INGEST_KEY).distinct()
        _load(lines, contents, loaded, table_root, quarantine_root)


def _load(lines: DataFrame, contents: DataFrame, loaded: DataFrame, table_root: str, quarantine_root: str) -> None:
    keep = [*INGEST_KEY, "file_day"]
    events = (ads.parse_log(lines, on_malformed="drop", keep=keep)
              .withColumn("is_impression", F.coalesce(F.col("view_type") == "1", F.lit(False))))
    _replace_rows(events, contents.where("valid"), loaded, table_root, EVENT_TABLE_SCHEMA, ["day", "file_day"])
    _replace_rows(ads.quarantine(lines, keep=keep), contents.where("NOT valid"), loaded, quarantine_root,
                  QUARANTINE_SCHEMA, ["file_day"])


def read_event_table(spark: SparkSession, table_root: str) -> DataFrame:
    """The ingested event table with partition columns kept as text."""
    return (spark.read.schema(EVENT_TABLE_SCHEMA).parquet(table_root).where("src_file IS NOT NULL")
            .select("src_file", "offset", "area_id", "user_id", "view_type", "day", "is_impression"))


def read_quarantine(spark: SparkSession, quarantine_root: str) -> DataFrame:
    """The malformed lines of all loaded files, with their reason."""
    return (spark.read.schema(QUARANTINE_SCHEMA).parquet(quarantine_root).where("src_file IS NOT NULL")
            .select("src_file", "offset", "line", "reason"))
