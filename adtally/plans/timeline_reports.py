"""Named reports over timed ad events (the ``ad_timeline`` table), each with a DuckDB statement of its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adtally.operators import timeline
from adtally.sources.tables import read_table


def click_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each click with the impression that led to it and the delay between them."""
    return timeline.attribute_clicks(read_table(spark, data_dir, "ad_timeline"))


CLICK_ATTRIBUTION_SQL = """
WITH impressions AS (
  SELECT user_id, area_id, ts, max(event_id) AS impression_id FROM ad_timeline
  WHERE view_type = '1' AND ts IS NOT NULL GROUP BY ALL
)
SELECT c.event_id, i.impression_id, (epoch_us(c.ts) - epoch_us(i.ts)) // 1000 AS delay_ms
FROM (SELECT * FROM ad_timeline WHERE view_type IS DISTINCT FROM '1') c
ASOF LEFT JOIN impressions i ON c.user_id = i.user_id AND c.area_id = i.area_id AND c.ts >= i.ts"""


def user_day_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and day, the areas visited in first-seen order."""
    return timeline.user_day_areas(read_table(spark, data_dir, "ad_timeline"))


USER_DAY_SESSIONS_SQL = """
SELECT user_id, day, list(area_id ORDER BY us, event_id) AS areas FROM (
  SELECT user_id, area_id, strftime(make_timestamp(epoch_us(ts)), '%Y%m%d') AS day, epoch_us(ts) AS us, event_id
  FROM ad_timeline WHERE ts IS NOT NULL AND user_id IS NOT NULL AND area_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id, day, area_id ORDER BY us, event_id) = 1)
GROUP BY user_id, day"""


def click_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each impression with its user's and area's last week and whether a click followed, as input for click models."""
    return timeline.click_features(read_table(spark, data_dir, "ad_timeline"))


CLICK_FEATURES_SQL = """
WITH e AS (
  SELECT event_id, user_id, area_id, epoch_us(ts) AS us, coalesce(view_type = '1', false) AS imp FROM ad_timeline
  WHERE ts IS NOT NULL AND user_id IS NOT NULL AND area_id IS NOT NULL
),
led AS (
  SELECT max_by(i.event_id, (i.us, i.event_id)) AS event_id FROM e c
  JOIN e i ON i.user_id = c.user_id AND i.area_id = c.area_id AND i.us <= c.us
  WHERE i.imp AND NOT c.imp GROUP BY c.event_id
),
known AS (
  SELECT *, count(*) FILTER (imp) OVER u AS user_pv, count(*) FILTER (NOT imp) OVER u AS user_click,
         count(*) FILTER (imp) OVER a AS area_pv, count(*) FILTER (NOT imp) OVER a AS area_click,
         max(us) FILTER (imp) OVER (PARTITION BY user_id ORDER BY us RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM e
  WINDOW u AS (PARTITION BY user_id ORDER BY us RANGE BETWEEN 604800000000 PRECEDING AND 1 PRECEDING),
         a AS (PARTITION BY area_id ORDER BY us RANGE BETWEEN 604800000000 PRECEDING AND 1 PRECEDING)
)
SELECT event_id, event_id IN (SELECT event_id FROM led) AS clicked, user_pv, user_click, area_pv, area_click,
       (us - seen) // 1000 AS since_view_ms
FROM known WHERE imp"""

# What the stream of current users returns once all events have come.
USER_CURRENT_SQL = """
SELECT user_id, min(ts) AS first_ts, max(ts) AS last_ts,
       max_by(area_id, (ts, event_id)) FILTER (area_id IS NOT NULL) AS last_area,
       count(*) FILTER (view_type = '1') AS pv, count(*) FILTER (view_type IS DISTINCT FROM '1') AS click
FROM ad_timeline WHERE ts IS NOT NULL AND user_id IS NOT NULL GROUP BY user_id"""
