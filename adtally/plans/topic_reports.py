"""Named reports over recorded topic messages (the ``topic_records`` table).

Each report is a function ``(spark, data_dir) -> DataFrame``; beside it is a
DuckDB statement of the same result where one can state it exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.operators import topics
from adtally.sources.tables import read_table


def topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_records")


# One row per record position, and the value split at its first '---', in DuckDB.
RECORDS_SQL = """
records AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_records),
decoded AS (
  SELECT *, CASE WHEN value IS NOT NULL AND strpos(value, '---') > 0
                 THEN left(value, strpos(value, '---') - 1) END AS head,
            CASE WHEN value IS NOT NULL AND strpos(value, '---') > 0
                 THEN substr(value, strpos(value, '---') + 3) END AS embedded_key
  FROM records
),
valid AS (
  SELECT *, CASE WHEN regexp_full_match(head, '[0-9]+') THEN TRY_CAST(head AS BIGINT) END AS ms
  FROM decoded
)"""


def _with(body: str) -> str:
    return "WITH " + RECORDS_SQL.strip() + "\n" + body


def topic_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event time and embedded key of each record, checked against its key."""
    return topics.decode(topic_records(spark, data_dir))


TOPIC_DECODE_SQL = _with("""
SELECT topic, "partition", "offset", key, make_timestamptz(ms * 1000) AS event_time, embedded_key,
       coalesce(embedded_key = key, false) AS key_matches, ms IS NOT NULL AS valid
FROM valid""")


def redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record positions delivered more than once."""
    return topics.redeliveries(topic_records(spark, data_dir))


REDELIVERY_REPORT_SQL = """
SELECT topic, "partition", "offset", CAST(count(*) AS INTEGER) AS copies
FROM topic_records GROUP BY ALL HAVING count(*) > 1"""


def partition_offset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, records, offsets and times per topic partition."""
    return topics.partition_summary(topic_records(spark, data_dir))


PARTITION_OFFSET_SUMMARY_SQL = """
SELECT topic, "partition", CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT "offset") AS BIGINT) AS n_records,
       min("offset") AS min_offset, max("offset") AS max_offset,
       CAST(max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS BIGINT) AS missing,
       min(timestamp) AS first_ts, max(timestamp) AS last_ts
FROM topic_records GROUP BY topic, "partition\""""


def top_keys_per_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest keys of each topic."""
    return topics.top_keys(topic_records(spark, data_dir), k=10)


TOP_KEYS_PER_TOPIC_SQL = _with("""
SELECT topic, CAST(rank AS INTEGER) AS rank, key, n_records FROM (
  SELECT topic, key, n_records,
         row_number() OVER (PARTITION BY topic ORDER BY n_records DESC, key COLLATE "C") AS rank
  FROM (SELECT topic, key, CAST(count(*) AS BIGINT) AS n_records FROM records
        WHERE key IS NOT NULL GROUP BY topic, key))
WHERE rank <= 10""")


def distinct_keys_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct keys per topic and UTC day."""
    return topics.distinct_keys_approx(topic_records(spark, data_dir))


def delivery_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50/p95/p99 of delivery delay per topic."""
    return topics.delay_quantiles(topic_records(spark, data_dir))


def stream_min_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum-ten batching per topic partition, replayed over the recorded topic.

    Records arrive in hourly waves of their append time; each partition
    releases everything it holds once ten or more are waiting.
    """
    from adtally.streaming.min_batch import replay_min_batch
    records = topic_records(spark, data_dir)
    wave = topics.floor_div(F.unix_micros("timestamp"), 3_600_000_000)
    return replay_min_batch(records.withColumn("__wave", wave), "__wave")


STREAM_MIN_BATCH_SQL = """
WITH w AS (
  SELECT *, epoch_us(timestamp) // 3600000000 AS wave FROM topic_records
),
per_wave AS (SELECT topic, "partition", wave, count(*) AS n FROM w GROUP BY ALL),
scan AS (
  -- running sum since the last release; a release happens when it reaches ten
  WITH RECURSIVE r AS (
    SELECT topic, "partition", wave, n, rn FROM (
      SELECT *, row_number() OVER (PARTITION BY topic, "partition" ORDER BY wave) AS rn FROM per_wave)
  ),
  s(topic, "partition", rn, wave, held, releases, group_no) AS (
    SELECT topic, "partition", rn, wave, n, CASE WHEN n >= 10 THEN 1 ELSE 0 END, 1 FROM r WHERE rn = 1
    UNION ALL
    SELECT r.topic, r."partition", r.rn, r.wave,
           CASE WHEN s.held >= 10 THEN r.n ELSE s.held + r.n END,
           s.releases + CASE WHEN (CASE WHEN s.held >= 10 THEN r.n ELSE s.held + r.n END) >= 10 THEN 1 ELSE 0 END,
           s.group_no + CASE WHEN s.held >= 10 THEN 1 ELSE 0 END
    FROM s JOIN r ON r.topic = s.topic AND r."partition" = s."partition" AND r.rn = s.rn + 1
  )
  SELECT * FROM s
),
groups AS (
  SELECT topic, "partition", group_no, max(held) AS batch_size, max(releases) AS batch_no
  FROM scan GROUP BY ALL HAVING max(held) >= 10
)
SELECT w.topic, w."partition", w."offset", w.key, w.value, CAST(g.batch_no AS INTEGER) AS batch_no,
       CAST(g.batch_size AS INTEGER) AS batch_size
FROM w JOIN scan s ON s.topic = w.topic AND s."partition" = w."partition" AND s.wave = w.wave
JOIN groups g ON g.topic = s.topic AND g."partition" = s."partition" AND g.group_no = s.group_no"""

KEY_COUNTS_HOURLY_SQL = "WITH " + RECORDS_SQL.strip() + """
SELECT key, make_timestamptz(ms // 3600000 * 3600000 * 1000) AS window_start,
       CAST(count(*) AS BIGINT) AS n_records
FROM valid WHERE key IS NOT NULL AND ms IS NOT NULL GROUP BY ALL"""

TOPIC_INGEST_SQL = """
SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", key, value, timestamp
FROM topic_records"""

STREAM_SUBSCRIBE_SQL = """
SELECT topic, "partition", "offset", key, value,
       'partition = ' || "partition" || ', offset = ' || "offset" || ', key = ' || coalesce(key, 'null')
       || ', value = ' || coalesce(value, 'null') AS line
FROM topic_records"""

STREAM_PROCESS_THEN_COMMIT_SQL = """
SELECT topic, "partition", "offset", key, value FROM topic_records"""

VISIT_SESSIONS_SQL = r"""
WITH visits AS (
  SELECT DISTINCT topic, partition, "offset", key, CAST(regexp_extract(value, '^([0-9]{1,14})---', 1) AS BIGINT) AS ms
  FROM topic_records WHERE key IS NOT NULL AND regexp_matches(value, '^[0-9]{1,14}---')
),
marked AS (
  SELECT key, ms, CAST(coalesce(ms - lag(ms) OVER (PARTITION BY key ORDER BY ms) > 1800000, true) AS INT) AS starts FROM visits
),
numbered AS (SELECT key, ms, sum(starts) OVER (PARTITION BY key ORDER BY ms ROWS UNBOUNDED PRECEDING) AS session FROM marked)
SELECT key, make_timestamp(min(ms) * 1000) AS session_start, make_timestamp(max(ms) * 1000) AS session_end,
       count(*) AS n_records
FROM numbered GROUP BY key, session"""
