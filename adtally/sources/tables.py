"""Parquet tables of a data folder.

Each table lives at ``<base>/<name>.parquet``.  Reading is lazy: queries
select the columns they need, and Catalyst pushes that projection and any
filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))
