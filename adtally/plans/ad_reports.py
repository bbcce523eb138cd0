"""Named ad log reports over a data folder holding ``ad_log`` (and ``user_profile``).

Each report is a function ``(spark, data_dir) -> DataFrame`` that reads the
raw log table, parses it leniently (malformed lines count nowhere; see
:func:`ad_log_quarantine` for them) and applies one operator.  Beside each
report is a DuckDB statement over the same tables that states the same result
independently; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adtally.operators import ads, profiles as prof
from adtally.sources.tables import read_table

LOG_KEY = ["src_file", "offset"]


def ad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ad_log")


def ad_events(spark: SparkSession, data_dir: str, keep: list[str] | None = None) -> DataFrame:
    """Valid events of the raw log, malformed lines left out."""
    return ads.parse_log(ad_lines(spark, data_dir), on_malformed="drop",
                         keep=keep if keep is not None else [])


# Valid events of ad_log in DuckDB: one trailing CR dropped, split on every tab.
EVENTS_SQL = """
parsed AS (
  SELECT src_file, "offset", line,
         string_split(CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1)
                           ELSE line END, chr(9)) AS f
  FROM ad_log
),
events AS (
  SELECT src_file, "offset", f[1] AS area_id, f[2] AS user_id, f[3] AS view_type, f[4] AS day,
         CASE WHEN f[3] = '1' THEN 1 ELSE 0 END AS is_pv
  FROM parsed WHERE len(f) >= 4 AND f[4] <> ''
),
counts AS (
  SELECT area_id, day, CAST(sum(is_pv) AS BIGINT) AS pv, CAST(count(*) - sum(is_pv) AS BIGINT) AS click
  FROM events GROUP BY area_id, day
)"""


def _with(body: str) -> str:
    return "WITH " + EVENTS_SQL.strip() + "\n" + body


# Ratio text in DuckDB: the double's shortest decimal, rounded half up to 2 places.
RATIO_TEXT_SQL = ("CASE WHEN pv = 0 THEN 'Infinity%' ELSE "
                  "CAST(round(CAST(CAST(click::DOUBLE / pv * 100 AS VARCHAR) AS DECIMAL(38, 20)), 2)"
                  " AS VARCHAR) || '%' END")
RATIO_SQL = "CASE WHEN pv = 0 THEN 'Infinity'::DOUBLE ELSE click::DOUBLE / pv * 100 END"


def ad_log_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed events of every valid line, keyed by (src_file, offset)."""
    return ad_events(spark, data_dir, keep=LOG_KEY)


AD_LOG_PARSE_SQL = _with(
    "SELECT src_file, \"offset\", area_id, user_id, view_type, day FROM events")


def ad_log_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every malformed line with its reason."""
    return ads.quarantine(ad_lines(spark, data_dir), keep=LOG_KEY)


AD_LOG_QUARANTINE_SQL = _with("""
SELECT src_file, "offset", line,
       CASE WHEN len(f) < 4 THEN 'too_few_fields' ELSE 'empty_day' END AS reason
FROM parsed WHERE len(f) < 4 OR f[4] = ''""")


def impression_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impression events only, with their day."""
    return ads.impressions(ad_events(spark, data_dir, keep=LOG_KEY), keep=LOG_KEY)


IMPRESSION_FILTER_SQL = _with(
    "SELECT src_file, \"offset\", day FROM events WHERE view_type = '1'")


def event_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event with pv/click flags."""
    return ads.flag_events(ad_events(spark, data_dir, keep=LOG_KEY), keep=LOG_KEY)


EVENT_FLAGS_SQL = _with("""
SELECT src_file, "offset", area_id, day, CAST(is_pv AS INTEGER) AS pv,
       CAST(1 - is_pv AS INTEGER) AS click FROM events""")


def area_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impressions and clicks per area and day."""
    return ads.area_day_counts(ad_events(spark, data_dir))


AREA_DAY_COUNTS_SQL = _with("SELECT area_id, day, pv, click FROM counts")


def area_day_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """The click-through report per area and day."""
    return ads.ctr_report(ad_events(spark, data_dir))


AREA_DAY_CTR_SQL = _with(f"SELECT area_id, day, pv, click, {RATIO_TEXT_SQL} AS click_ratio FROM counts")


def click_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """The click ratio double per area and day."""
    return (ads.with_click_ratio(ads.area_day_counts(ad_events(spark, data_dir)))
            .select("area_id", "day", "click_ratio"))


CLICK_RATIO_SQL = _with(f"SELECT area_id, day, {RATIO_SQL} AS click_ratio FROM counts")


def percent_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """The click ratio as report text per area and day."""
    return (ads.with_ratio_text(ads.area_day_counts(ad_events(spark, data_dir)), "ratio_text")
            .select("area_id", "day", "ratio_text"))


PERCENT_FORMAT_SQL = _with(f"SELECT area_id, day, {RATIO_TEXT_SQL} AS ratio_text FROM counts")


def pv_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impressions per day."""
    return ads.pv_by_day(ad_events(spark, data_dir))


PV_BY_DAY_SQL = _with(
    "SELECT day, CAST(count(*) AS BIGINT) AS pv FROM events WHERE view_type = '1' GROUP BY day")


def pv_rank_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days densely ranked by impressions."""
    return ads.pv_rank_dense(ads.pv_by_day(ad_events(spark, data_dir)))


PV_RANK_DENSE_SQL = _with("""
SELECT day, pv, CAST(dense_rank() OVER (ORDER BY pv DESC) AS INTEGER) AS rank
FROM (SELECT day, CAST(count(*) AS BIGINT) AS pv FROM events WHERE view_type = '1' GROUP BY day)""")


def ctr_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impressions, clicks, ratio and active days per area."""
    return ads.ctr_by(ad_events(spark, data_dir), "area_id", "day", "n_days")


CTR_BY_AREA_SQL = _with(f"""
SELECT area_id, pv, click, {RATIO_SQL} AS click_ratio, n_days FROM (
  SELECT area_id, CAST(sum(pv) AS BIGINT) AS pv, CAST(sum(click) AS BIGINT) AS click,
         CAST(count(*) AS BIGINT) AS n_days FROM counts GROUP BY area_id)""")


def ctr_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impressions, clicks, ratio and active areas per day."""
    return ads.ctr_by(ad_events(spark, data_dir), "day", "area_id", "n_areas")


CTR_BY_DAY_SQL = _with(f"""
SELECT day, pv, click, {RATIO_SQL} AS click_ratio, n_areas FROM (
  SELECT day, CAST(sum(pv) AS BIGINT) AS pv, CAST(sum(click) AS BIGINT) AS click,
         CAST(count(*) AS BIGINT) AS n_areas FROM counts GROUP BY day)""")


def ctr_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report with area, day and grand-total subtotals."""
    return ads.ctr_rollup(ad_events(spark, data_dir))


CTR_ROLLUP_SQL = _with(f"""
SELECT level, area_id, day, pv, click, {RATIO_TEXT_SQL} AS click_ratio FROM (
  SELECT 'area_day' AS level, area_id, day, pv, click FROM counts
  UNION ALL SELECT 'area', area_id, NULL, CAST(sum(pv) AS BIGINT), CAST(sum(click) AS BIGINT)
            FROM counts GROUP BY area_id
  UNION ALL SELECT 'day', NULL, day, CAST(sum(pv) AS BIGINT), CAST(sum(click) AS BIGINT)
            FROM counts GROUP BY day
  UNION ALL SELECT 'all', NULL, NULL, CAST(sum(pv) AS BIGINT), CAST(sum(click) AS BIGINT)
            FROM counts)""")


def area_day_uv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users and distinct clicking users per area and day."""
    return ads.area_day_uv(ad_events(spark, data_dir))


AREA_DAY_UV_SQL = _with("""
SELECT area_id, day, CAST(count(DISTINCT user_id) AS BIGINT) AS uv,
       CAST(count(DISTINCT CASE WHEN is_pv = 0 THEN user_id END) AS BIGINT) AS click_uv
FROM events GROUP BY area_id, day""")


def area_day_uv_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users per area and day."""
    return ads.area_day_uv_approx(ad_events(spark, data_dir))


def area_share_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each area's share of the day's impressions."""
    return ads.area_share_of_day(ad_events(spark, data_dir))


AREA_SHARE_OF_DAY_SQL = _with("""
SELECT area_id, day, pv, day_pv, CASE WHEN day_pv = 0 THEN NULL ELSE pv::DOUBLE / day_pv END AS pv_share
FROM (SELECT area_id, day, pv, CAST(sum(pv) OVER (PARTITION BY day) AS BIGINT) AS day_pv FROM counts)""")


def ctr_day_over_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each area-day against the same area on the previous calendar day."""
    return ads.ctr_day_over_day(ad_events(spark, data_dir))


CTR_DAY_OVER_DAY_SQL = _with("""
, dated AS (
  SELECT *, CASE WHEN regexp_full_match(day, '[0-9]{8}')
                 THEN try_strptime(day, '%Y%m%d')::DATE END AS d FROM counts
)
SELECT c.area_id, c.day, c.pv, c.click,
       CASE WHEN c.d IS NULL THEN NULL ELSE coalesce(p.pv, 0) END AS prev_pv,
       CASE WHEN c.d IS NULL THEN NULL ELSE coalesce(p.click, 0) END AS prev_click,
       CASE WHEN c.d IS NULL THEN NULL ELSE c.pv - coalesce(p.pv, 0) END AS pv_change
FROM dated c LEFT JOIN dated p ON p.area_id = c.area_id AND p.d = c.d - INTERVAL 1 DAY""").replace(
    ")\n, dated", "),\ndated")


def pv_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative impressions per area, day by day."""
    return ads.pv_running_total(ad_events(spark, data_dir))


PV_RUNNING_TOTAL_SQL = _with("""
SELECT area_id, day, pv,
       CAST(sum(pv) OVER (PARTITION BY area_id ORDER BY day COLLATE "C"
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cum_pv
FROM counts""")


def top_areas_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five areas with most impressions each day."""
    return ads.top_areas_per_day(ad_events(spark, data_dir), k=5)


TOP_AREAS_PER_DAY_SQL = _with("""
SELECT day, CAST(rank AS INTEGER) AS rank, area_id, pv, click FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY pv DESC, area_id COLLATE "C") AS rank
  FROM counts) WHERE rank <= 5""")


def ctr_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area-days with no impressions or more clicks than impressions."""
    return ads.ctr_anomalies(ad_events(spark, data_dir))


CTR_ANOMALIES_SQL = _with("""
SELECT area_id, day, pv, click,
       CASE WHEN pv = 0 THEN 'no_impressions' ELSE 'clicks_exceed_impressions' END AS reason
FROM counts WHERE pv = 0 OR click > pv""")


def ctr_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50/p90/p99 of the click ratio over area-days with impressions."""
    return ads.ctr_quantiles(ad_events(spark, data_dir))


def user_day_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impressions, clicks and areas per user and day."""
    return ads.user_day_activity(ad_events(spark, data_dir))


USER_DAY_ACTIVITY_SQL = _with("""
SELECT user_id, day, CAST(sum(is_pv) AS BIGINT) AS pv, CAST(count(*) - sum(is_pv) AS BIGINT) AS click,
       CAST(count(DISTINCT area_id) AS BIGINT) AS n_areas
FROM events GROUP BY user_id, day""")


def top_clickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 users with most clicks."""
    return ads.top_clickers(ad_events(spark, data_dir), k=100)


TOP_CLICKERS_SQL = _with("""
SELECT CAST(row_number() OVER (ORDER BY click DESC, user_id COLLATE "C") AS INTEGER) AS rank,
       user_id, click, pv FROM (
  SELECT user_id, CAST(count(*) - sum(is_pv) AS BIGINT) AS click, CAST(sum(is_pv) AS BIGINT) AS pv
  FROM events GROUP BY user_id HAVING count(*) - sum(is_pv) > 0)
ORDER BY rank LIMIT 100""")


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohorts by first active day with day-1 and day-7 returns."""
    return ads.user_retention(ad_events(spark, data_dir))


USER_RETENTION_SQL = _with("""
, active AS (
  SELECT DISTINCT user_id, try_strptime(day, '%Y%m%d')::DATE AS d FROM events
  WHERE regexp_full_match(day, '[0-9]{8}') AND try_strptime(day, '%Y%m%d') IS NOT NULL
),
cohorts AS (SELECT user_id, min(d) AS c FROM active GROUP BY user_id)
SELECT strftime(c.c, '%Y%m%d') AS cohort_day, CAST(count(*) AS BIGINT) AS n_users,
       CAST(count(*) FILTER (WHERE EXISTS (SELECT 1 FROM active a WHERE a.user_id = c.user_id
                                          AND a.d = c.c + INTERVAL 1 DAY)) AS BIGINT) AS retained_d1,
       CAST(count(*) FILTER (WHERE EXISTS (SELECT 1 FROM active a WHERE a.user_id = c.user_id
                                          AND a.d = c.c + INTERVAL 7 DAY)) AS BIGINT) AS retained_d7
FROM cohorts c GROUP BY c.c""").replace(")\n, active", "),\nactive")


def profile_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean profile row per user."""
    return prof.profile_clean(read_table(spark, data_dir, "user_profile"))


CLEAN_PROFILES_SQL = """
clean_rows AS (
  SELECT user_id,
         CASE WHEN age BETWEEN 1 AND 120 THEN age END AS age,
         CASE WHEN lower(trim(gender, ' ' || chr(9))) IN ('male', 'female')
              THEN lower(trim(gender, ' ' || chr(9))) END AS gender,
         CASE WHEN score BETWEEN 0 AND 100 THEN score END AS score
  FROM user_profile
),
profiles AS (
  SELECT user_id,
         CASE WHEN min(age) = max(age) THEN min(age) END AS age,
         CASE WHEN min(gender) = max(gender) THEN min(gender) END AS gender,
         CASE WHEN min(score) = max(score) THEN min(score) END AS score,
         coalesce(min(age) <> max(age), false) OR coalesce(min(gender) <> max(gender), false)
           OR coalesce(min(score) <> max(score), false) AS conflict,
         CAST(count(*) AS BIGINT) AS n_rows
  FROM clean_rows GROUP BY user_id
)"""

PROFILE_CLEAN_SQL = ("WITH " + CLEAN_PROFILES_SQL.strip()
                     + "\nSELECT user_id, CAST(age AS INTEGER) AS age, gender, "
                       "CAST(score AS INTEGER) AS score, conflict, n_rows FROM profiles")


def ctr_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impressions, clicks, ratio and users by cleaned profile gender."""
    return prof.ctr_by_gender(ad_events(spark, data_dir),
                              read_table(spark, data_dir, "user_profile"))


CTR_BY_GENDER_SQL = _with(", " + CLEAN_PROFILES_SQL.strip() + f"""
SELECT gender, pv, click, {RATIO_SQL} AS click_ratio, users FROM (
  SELECT coalesce(p.gender, 'unknown') AS gender, CAST(sum(is_pv) AS BIGINT) AS pv,
         CAST(count(*) - sum(is_pv) AS BIGINT) AS click, CAST(count(DISTINCT e.user_id) AS BIGINT) AS users
  FROM events e LEFT JOIN profiles p ON p.user_id = e.user_id GROUP BY 1)""").replace(")\n, clean", "),\nclean")


def ctr_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impressions, clicks and ratio by ten-year age band."""
    return prof.ctr_by_age_band(ad_events(spark, data_dir),
                                read_table(spark, data_dir, "user_profile"))


CTR_BY_AGE_BAND_SQL = _with(", " + CLEAN_PROFILES_SQL.strip() + f"""
SELECT age_band, pv, click, {RATIO_SQL} AS click_ratio FROM (
  SELECT CASE WHEN p.age IS NULL THEN 'unknown'
              ELSE CAST(p.age // 10 * 10 AS VARCHAR) || '-' || CAST(p.age // 10 * 10 + 9 AS VARCHAR)
         END AS age_band,
         CAST(sum(is_pv) AS BIGINT) AS pv, CAST(count(*) - sum(is_pv) AS BIGINT) AS click
  FROM events e LEFT JOIN profiles p ON p.user_id = e.user_id GROUP BY 1)""").replace(")\n, clean", "),\nclean")


def users_without_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log users with no profile row."""
    return prof.users_without_profile(ad_events(spark, data_dir),
                                      read_table(spark, data_dir, "user_profile"))


USERS_WITHOUT_PROFILE_SQL = _with("""
SELECT user_id, CAST(count(*) AS BIGINT) AS n_events, min(day COLLATE "C") AS first_day
FROM events WHERE user_id NOT IN (SELECT user_id FROM user_profile) GROUP BY user_id""")


def duplicate_lines_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log file: lines, distinct lines and lines repeating the one before."""
    return ads.duplicate_lines_by_file(ad_lines(spark, data_dir))


DUPLICATE_LINES_BY_FILE_SQL = """
SELECT src_file, CAST(count(*) AS BIGINT) AS n_lines, CAST(count(DISTINCT line) AS BIGINT) AS n_distinct,
       CAST(count(*) FILTER (WHERE line = prev) AS BIGINT) AS n_adjacent_repeats
FROM (SELECT src_file, line, lag(line) OVER (PARTITION BY src_file ORDER BY "offset") AS prev FROM ad_log)
GROUP BY src_file"""


def late_lines_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log file: valid lines dated before or after the file's own day."""
    return ads.late_lines_by_file(ad_events(spark, data_dir, keep=["src_file"]))


LATE_LINES_BY_FILE_SQL = _with("""
SELECT src_file, file_day, CAST(count(*) AS BIGINT) AS n_valid,
       CAST(count(*) FILTER (WHERE dated) AS BIGINT) AS n_dated,
       CAST(count(*) FILTER (WHERE dated AND day COLLATE "C" < file_day) AS BIGINT) AS n_late,
       CAST(count(*) FILTER (WHERE dated AND day COLLATE "C" > file_day) AS BIGINT) AS n_early,
       min(CASE WHEN dated AND day COLLATE "C" < file_day THEN day END COLLATE "C") AS earliest_day
FROM (SELECT src_file, day, regexp_full_match(day, '[0-9]{8}') AS dated,
             nullif(regexp_extract(src_file, 'ad_data_([0-9]{8})[^/]*$', 1), '') AS file_day FROM events)
GROUP BY src_file, file_day""")


def area_week_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling seven-day impressions, clicks and click ratio per area and day."""
    return ads.area_week_ctr(ad_events(spark, data_dir), days=7)


AREA_WEEK_CTR_SQL = _with("""
, dated AS (
  SELECT area_id, day, pv, click, try_strptime(day, '%Y%m%d')::DATE AS d FROM counts
  WHERE regexp_full_match(day, '[0-9]{8}') AND try_strptime(day, '%Y%m%d') IS NOT NULL
)
SELECT area_id, day, pv_7d, click_7d,
       CASE WHEN pv_7d = 0 THEN 'Infinity'::DOUBLE ELSE click_7d::DOUBLE / pv_7d * 100 END AS click_ratio_7d
FROM (SELECT area_id, day,
             CAST(sum(pv) OVER w AS BIGINT) AS pv_7d, CAST(sum(click) OVER w AS BIGINT) AS click_7d
      FROM dated
      WINDOW w AS (PARTITION BY area_id ORDER BY d RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW))""").replace(
    ")\n, dated", "),\ndated")


def collector_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, malformed and late lines per collector and file day."""
    return ads.collector_quality(ad_lines(spark, data_dir))


COLLECTOR_QUALITY_SQL = _with("""
SELECT collector, file_day, n_lines, n_malformed, n_late,
       n_malformed::DOUBLE / n_lines AS malformed_share, n_late::DOUBLE / n_lines AS late_share
FROM (
  SELECT nullif(regexp_extract(src_file, '(collector-[^/]+)/', 1), '') AS collector,
         nullif(regexp_extract(src_file, 'ad_data_([0-9]{8})[^/]*$', 1), '') AS file_day,
         CAST(count(*) AS BIGINT) AS n_lines,
         CAST(count(*) FILTER (WHERE NOT (len(f) >= 4 AND f[4] <> '')) AS BIGINT) AS n_malformed,
         CAST(count(*) FILTER (WHERE len(f) >= 4 AND f[4] <> '' AND regexp_full_match(f[4], '[0-9]{8}')
                                 AND f[4] COLLATE "C" < nullif(regexp_extract(src_file, 'ad_data_([0-9]{8})[^/]*$', 1), ''))
              AS BIGINT) AS n_late
  FROM parsed GROUP BY 1, 2)""")


def collector_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines repeating the line before them, per collector and file day."""
    return ads.collector_duplicates(ad_lines(spark, data_dir))


COLLECTOR_DUPLICATES_SQL = """
SELECT *, n_repeats::DOUBLE / n_lines AS repeat_share FROM (
  SELECT nullif(regexp_extract(src_file, '([^/]+)/[^/]*$', 1), '') AS collector,
         nullif(regexp_extract(src_file, 'ad_data_([0-9]{8})[^/]*$', 1), '') AS file_day,
         CAST(count(*) AS BIGINT) AS n_lines, CAST(count(*) FILTER (WHERE line = prev) AS BIGINT) AS n_repeats
  FROM (SELECT src_file, line, lag(line) OVER (PARTITION BY src_file ORDER BY "offset") AS prev FROM ad_log)
  GROUP BY 1, 2)"""


def reach_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users saw how many ads each day, and how often they clicked."""
    return ads.reach_frequency(ad_events(spark, data_dir))


REACH_FREQUENCY_SQL = _with("""
SELECT day, views, CAST(count(*) AS BIGINT) AS n_users, CAST(sum(click) AS BIGINT) AS click FROM (
  SELECT day, user_id, CAST(sum(is_pv) AS BIGINT) AS views, count(*) - sum(is_pv) AS click
  FROM events GROUP BY day, user_id)
GROUP BY day, views""")


def area_ctr_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area-days whose click ratio leaves the range of the area's trailing month."""
    return ads.ctr_change_points(ad_events(spark, data_dir), deviations=3.0, days=30)


AREA_CTR_CHANGE_POINTS_SQL = _with("""
, ratios AS (
  SELECT area_id, day, click::DOUBLE / pv * 100 AS click_ratio, try_strptime(day, '%Y%m%d')::DATE AS d FROM counts
  WHERE pv > 0 AND regexp_full_match(day, '[0-9]{8}') AND try_strptime(day, '%Y%m%d') IS NOT NULL
),
months AS (
  SELECT c.area_id, c.day, c.click_ratio,
         CASE WHEN min(p.click_ratio) = max(p.click_ratio) THEN min(p.click_ratio) ELSE avg(p.click_ratio) END AS mean_ratio,
         CASE WHEN min(p.click_ratio) = max(p.click_ratio) THEN 0.0::DOUBLE ELSE stddev_samp(p.click_ratio) END AS sd_ratio
  FROM ratios c JOIN ratios p ON p.area_id = c.area_id AND p.d < c.d AND p.d >= c.d - INTERVAL 30 DAY
  GROUP BY ALL HAVING count(*) >= 2
)
SELECT * FROM months WHERE abs(click_ratio - mean_ratio) > 3 * sd_ratio""").replace(")\n, ratios", "),\nratios")
