"""Comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["ad_log", "user_profile", "saved_counts", "text_lines", "keyed_texts",
          "topic_records", "ip_hits", "ad_timeline", "ad_log_fixed"]


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return v
        return round(v, 9)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def canon(rows) -> list[tuple]:
    """Rows as a sorted list of normalised tuples (order-insensitive comparison)."""
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def lines_df(spark, lines: list[str], **extra):
    """A DataFrame of (src_file, offset, line) from literal lines."""
    rows = [(extra.get("src_file", "logs/c/ad_data_20240105.txt"), i, ln) for i, ln in enumerate(lines)]
    return spark.createDataFrame(rows, "src_file string, offset long, line string")


def duck_for(data_dir: str):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con
