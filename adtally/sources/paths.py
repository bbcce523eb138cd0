"""Path checks for jobs that read one place and write another.

Paths go through Hadoop's ``FileSystem`` so the same checks work for local
folders and for HDFS or object stores.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


class PathConflictError(ValueError):
    """An output path would overwrite or sit inside one of the job's inputs."""


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def qualified(spark: SparkSession, path: str) -> str:
    """The fully qualified form of ``path`` (scheme, authority, absolute path)."""
    fs, hpath = _fs_and_path(spark, path)
    return fs.makeQualified(hpath).toString().rstrip("/")


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def delete(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job made itself, if it is there."""
    fs, hpath = _fs_and_path(spark, path)
    fs.delete(hpath, True)


def matches(spark: SparkSession, path: str) -> list[str]:
    """The existing files and folders that ``path``, which may be a glob pattern, stands for."""
    fs, hpath = _fs_and_path(spark, path)
    return [fs.makeQualified(found.getPath()).toString().rstrip("/") for found in fs.globStatus(hpath) or []]


def require_exists(spark: SparkSession, path: str) -> None:
    """Fail unless ``path`` exists or, as a glob pattern, matches something."""
    if not exists(spark, path) and not matches(spark, path):
        raise FileNotFoundError(f"input path does not exist: {path}")


def check_output(spark: SparkSession, inputs: list[str], output: str) -> None:
    """Refuse an output equal to, or inside, any input; inputs must exist.

    A glob pattern stands for everything that it matches.  Runs before anything is written or deleted, so a refused job changes
    nothing on disk.
    """
    for path in inputs:
        require_exists(spark, path)
        for found in {qualified(spark, path), *matches(spark, path)}:
            check_apart(spark, found, output)


def check_apart(spark: SparkSession, source: str, output: str) -> None:
    """Refuse an output that equals ``source``, lies inside it or holds it."""
    src, out = qualified(spark, source), qualified(spark, output)
    if out == src or out.startswith(src + "/"):
        raise PathConflictError(f"output {output} equals or lies inside input {source}")
    if src.startswith(out + "/"):
        raise PathConflictError(f"replacing output {output} would delete input {source}")
