"""Named queries whose result is what a job wrote: run the job, read its output back.

Each writes under a new folder in the shared checkpoint folder
(``spark.checkpoint.dir``) and returns a DataFrame over the written files, so
the result shows the bytes, order and partitions the job really produced.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.operators import ads, words
from adtally.plans import jobs
from adtally.plans.ad_reports import ad_events, ad_lines
from adtally.plans.count_reports import saved_count_lines
from adtally.plans.word_reports import text_lines
from adtally.session import scratch_path
from adtally.sources.sinks import read_sequence_file, write_sequence_file, write_tsv, write_tuples
from adtally.sources.tables import read_table
from adtally.sources.text import parse_saved_counts, read_lines
from adtally.streaming.topics import TopicConfig, publish_rows, read_topic

# The run date used when a daily run is asked for without one.
DEFAULT_RUN_DATE = "2024-03-16"


def _ranking(spark: SparkSession, data_dir: str, ascending: bool) -> DataFrame:
    work = scratch_path(spark, "daily-ranking")
    counts_dir, ranked_dir = os.path.join(work, "counts"), os.path.join(work, "ranked")
    jobs.daily_ranking_job(ad_events(spark, data_dir), counts_dir, ranked_dir, ascending=ascending)
    return jobs.read_ranked(spark, ranked_dir, "day", "pv").select("day", "pv", "pos")


def pv_by_day_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily ranking job, highest impressions first, read back from its one file."""
    return _ranking(spark, data_dir, ascending=False)


def pv_by_day_asc(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily ranking job, lowest impressions first."""
    return _ranking(spark, data_dir, ascending=True)


def key_ordered_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report written as one file in key byte order, read back with positions."""
    out = scratch_path(spark, "key-ordered-report")
    report = ads.ctr_report(ad_events(spark, data_dir)).select(*jobs.REPORT_COLUMNS)
    write_tsv(report, out, order_by=["area_id", "day"], single_file=True)
    return jobs.read_ordered_lines(spark, out)


def tsv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area-day counts written as raw tab-separated part files, read back."""
    out = scratch_path(spark, "tsv-sink")
    write_tsv(ads.area_day_counts(ad_events(spark, data_dir)), out)
    return read_lines(spark, out, lf_only=True)


def tuple_text_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Space-split word counts written as ``(word,cnt)`` lines, read back."""
    out = scratch_path(spark, "tuple-sink")
    write_tuples(words.word_count(text_lines(spark, data_dir), "space"), out)
    return read_lines(spark, out, lf_only=True)


def sequence_file_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed texts exported as an (IntWritable, Text) SequenceFile, read back."""
    out = scratch_path(spark, "sequence-file")
    write_sequence_file(read_table(spark, data_dir, "keyed_texts"), out)
    return read_sequence_file(spark, out)


def rank_saved_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved daily counts ordered by count, highest first, written to one file."""
    out = scratch_path(spark, "ranked-saved-counts")
    lines = saved_count_lines(spark, data_dir).filter(F.col("src_file").startswith("results/daycount/"))
    counts = parse_saved_counts(lines, on_invalid="drop", keep=[])
    write_tsv(counts, out, order_by=ads.rank_order("cnt", "name"), single_file=True)
    return jobs.read_ranked(spark, out, "name", "cnt").select("pos", "name", "cnt")


def area_day_ctr_daily(spark: SparkSession, data_dir: str,
                       run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """The daily run for ``run_date``: the day before, written to its partition."""
    root = scratch_path(spark, "daily-report")
    day = jobs.daily_report_job(ad_events(spark, data_dir), root, run_date)
    return jobs.read_day_partitions(spark, root).filter(F.col("day") == day)


def area_day_ctr_restate(spark: SparkSession, data_dir: str,
                         run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """The daily run with restatement of the days its new files touch."""
    root = scratch_path(spark, "restated-report")
    jobs.restate_job(ad_lines(spark, data_dir), root, run_date)
    return jobs.read_day_partitions(spark, root)


def ad_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ad log loaded into the day-partitioned event table, read back."""
    work = scratch_path(spark, "ad-log-ingest")
    table, quarantine = os.path.join(work, "events"), os.path.join(work, "quarantine")
    jobs.ingest_ad_log(ad_lines(spark, data_dir), table, quarantine)
    return jobs.read_event_table(spark, table)


def ad_log_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report figures that change when corrected log files replace the versions loaded first."""
    work = scratch_path(spark, "ad-log-reload")
    roots = [os.path.join(work, name) for name in ("events", "quarantine", "report")]
    jobs.load_and_report(ad_lines(spark, data_dir), *roots)
    return jobs.reload_ad_log(read_table(spark, data_dir, "ad_log_fixed"), *roots)


def stream_publish(spark: SparkSession, data_dir: str, topic: str = "ip-hits") -> DataFrame:
    """Visits published as keyed messages to a topic, read back from the topic."""
    cfg = TopicConfig(topic=topic, path=scratch_path(spark, "published-topic"))
    publish_rows(read_table(spark, data_dir, "ip_hits"), cfg, "ip", "ts")
    return read_topic(spark, cfg).select("key", "value")


def _ads_sql(body: str) -> str:
    from adtally.plans.ad_reports import EVENTS_SQL
    return "WITH " + EVENTS_SQL.strip() + "\n" + body


PV_BY_DAY_DESC_SQL = _ads_sql("""
SELECT day, pv, CAST(row_number() OVER (ORDER BY pv DESC, day COLLATE "C") AS INTEGER) AS pos
FROM (SELECT day, CAST(count(*) AS BIGINT) AS pv FROM events WHERE view_type = '1' GROUP BY day)""")

PV_BY_DAY_ASC_SQL = _ads_sql("""
SELECT day, pv, CAST(row_number() OVER (ORDER BY pv, day COLLATE "C") AS INTEGER) AS pos
FROM (SELECT day, CAST(count(*) AS BIGINT) AS pv FROM events WHERE view_type = '1' GROUP BY day)""")


def _report_sql(where: str = "") -> str:
    from adtally.plans.ad_reports import RATIO_TEXT_SQL
    return f"SELECT area_id, day, pv, click, {RATIO_TEXT_SQL} AS click_ratio FROM counts {where}"


KEY_ORDERED_OUTPUT_SQL = _ads_sql(f"""
SELECT CAST(row_number() OVER (ORDER BY area_id COLLATE "C", day COLLATE "C") AS INTEGER) AS pos,
       area_id || chr(9) || day || chr(9) || pv || chr(9) || click || chr(9) || click_ratio AS line
FROM ({_report_sql()})""")

TSV_SINK_SQL = _ads_sql(
    "SELECT area_id || chr(9) || day || chr(9) || pv || chr(9) || click AS line FROM counts")

AREA_DAY_CTR_DAILY_SQL = _ads_sql(_report_sql("WHERE day = '20240315'"))

AREA_DAY_CTR_RESTATE_SQL = _ads_sql(_report_sql(
    "WHERE day IN (SELECT day FROM events WHERE regexp_extract(src_file, '([^/]*)$', 1) "
    "= 'ad_data_20240315.txt')"))

AD_LOG_INGEST_SQL = _ads_sql(
    "SELECT src_file, \"offset\", area_id, user_id, view_type, day, view_type = '1' AS is_impression "
    "FROM events")

AD_LOG_RELOAD_SQL = """
WITH newest AS (SELECT src_file, max(version) AS version FROM ad_log_fixed GROUP BY src_file),
lines AS (
  SELECT line, 1 AS old, CAST(src_file NOT IN (SELECT src_file FROM newest) AS INT) AS new FROM ad_log
  UNION ALL SELECT line, 0, 1 FROM ad_log_fixed JOIN newest USING (src_file, version)
),
fields AS (
  SELECT string_split(CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END, chr(9)) AS f,
         old, new FROM lines
),
counts AS (
  SELECT f[1] AS area_id, f[4] AS day, count(*) FILTER (old = 1 AND f[3] = '1') AS old_pv,
         count(*) FILTER (old = 1 AND f[3] <> '1') AS old_click,
         count(*) FILTER (new = 1 AND f[3] = '1') AS pv, count(*) FILTER (new = 1 AND f[3] <> '1') AS click
  FROM fields WHERE len(f) >= 4 AND f[4] <> '' GROUP BY ALL
)
SELECT area_id, day, old_pv, old_click, pv, click FROM counts WHERE old_pv <> pv OR old_click <> click"""

TUPLE_TEXT_SINK_SQL = """
SELECT '(' || word || ',' || count(*) || ')' AS line FROM (
  SELECT unnest(CASE WHEN line = '' OR rtrim(line, ' ') <> '' THEN string_split(rtrim(line, ' '), ' ')
                     ELSE []::VARCHAR[] END) AS word FROM text_lines)
GROUP BY word"""

SEQUENCE_FILE_SINK_SQL = """
SELECT CAST(key AS INTEGER) AS key, value FROM keyed_texts
WHERE key IS NOT NULL AND key BETWEEN -2147483648 AND 2147483647 AND value IS NOT NULL"""

RANK_SAVED_COUNTS_SQL = r"""
WITH parsed AS (
  SELECT string_split(CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1)
                           ELSE line END, chr(9)) AS f
  FROM saved_counts WHERE starts_with(src_file, 'results/daycount/')
),
valid AS (
  SELECT f[1] AS name, TRY_CAST(f[2] AS BIGINT) AS cnt FROM parsed
  WHERE len(f) >= 2 AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
)
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, name COLLATE "C") AS INTEGER) AS pos, name, cnt
FROM valid"""

STREAM_PUBLISH_SQL = """
SELECT ip AS key, CAST(epoch_us(ts) // 1000 AS VARCHAR) || '---' || ip AS value
FROM ip_hits WHERE ip IS NOT NULL AND ts IS NOT NULL"""
