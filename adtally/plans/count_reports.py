"""Named reports over saved ``key<TAB>count`` result lines (the ``saved_counts`` table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.sources.tables import read_table
from adtally.sources.text import parse_saved_counts


def saved_count_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "saved_counts")


# Valid saved count lines in DuckDB.
SAVED_SQL = r"""
parsed AS (
  SELECT src_file, string_split(CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1)
                                     ELSE line END, chr(9)) AS f
  FROM saved_counts
),
valid AS (
  SELECT src_file, f[1] AS name,
         CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS cnt
  FROM parsed WHERE len(f) >= 2
)"""


def counts_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid saved lines as ``(src_file, name, cnt)``; invalid lines left out."""
    return parse_saved_counts(saved_count_lines(spark, data_dir), on_invalid="drop",
                              keep=["src_file"])


COUNTS_SCAN_SQL = ("WITH " + SAVED_SQL.strip()
                   + "\nSELECT src_file, name, cnt FROM valid WHERE cnt IS NOT NULL")


def result_kind(src_file) -> F.Column:
    """The second path segment of a saved result file (``daycount``, ``wordcount``)."""
    return F.get(F.split(src_file, "/", -1), 1)


def saved_counts_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """One total per (result kind, name) over all runs' valid lines."""
    parsed = counts_scan(spark, data_dir)
    return (parsed.groupBy(result_kind(F.col("src_file")).alias("kind"), "name")
            .agg(F.sum("cnt").alias("total"), F.count(F.lit(1)).alias("n_lines")))


SAVED_COUNTS_MERGE_SQL = ("WITH " + SAVED_SQL.strip() + """
SELECT string_split(src_file, '/')[2] AS kind, name, CAST(sum(cnt) AS BIGINT) AS total,
       CAST(count(*) AS BIGINT) AS n_lines
FROM valid WHERE cnt IS NOT NULL GROUP BY 1, 2""")
