"""Plain-text input: lines of a file or a folder, and saved count files.

Spark's text scan splits large files across tasks, accepts LF, CR and CRLF
line ends, and skips files whose names start with ``_`` or ``.``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from adtally.functions.adlog import strip_cr
from adtally.functions.counts import count_fields, parse_count
from adtally.sources.paths import require_exists

COUNT_MODES = ("fail", "drop")


def read_lines(spark: SparkSession, paths: str | list[str], glob: str | None = None,
               with_source: bool = False, lf_only: bool = False,
               keep_cr: bool = False) -> DataFrame:
    """One row per line (``line STRING``) of a file, or of every file in a folder.

    ``glob`` restricts the scan to matching file names.  With
    ``with_source`` the file path and the split start are kept as
    ``src_file`` / ``block_start``.  By default LF, CRLF and a lone CR all end
    a line; with ``lf_only`` only LF does and one CR before it is dropped, so
    a CR inside a line stays part of it.  With ``keep_cr`` only LF ends a line
    and every CR stays.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    for p in paths:
        require_exists(spark, p)
    reader = spark.read.format("text").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if lf_only or keep_cr:
        reader = reader.option("lineSep", "\n")
    df = reader.load(paths)
    if lf_only and not keep_cr:
        df = df.withColumn("value", strip_cr(F.col("value")))
    if with_source:
        df = df.select("value", F.col("_metadata.file_path").alias("src_file"),
                       F.col("_metadata.file_block_start").alias("block_start"))
    return df.withColumnRenamed("value", "line")


def with_line_positions(lines: DataFrame) -> DataFrame:
    """Add ``pos``: the 1-based position of each line in its file order.

    Lines are numbered without sending them to one task: each split counts
    its lines, a running sum over the (small) table of splits gives each split
    its first position, and a join hands that offset back to the lines.
    ``lines`` must come from :func:`read_lines` with ``with_source=True``.
    """
    tagged = lines.withColumn("__mid", F.monotonically_increasing_id())
    splits = (tagged.groupBy("src_file", "block_start")
              .agg(F.count(F.lit(1)).alias("__n"), F.min("__mid").alias("__first")))
    w = Window.orderBy("src_file", "block_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("__before", F.coalesce(F.sum("__n").over(w), F.lit(0)))
    return (tagged.join(splits.select("src_file", "block_start", "__first", "__before"),
                        ["src_file", "block_start"])
            .withColumn("pos", (F.col("__before") + F.col("__mid") - F.col("__first") + 1).cast("int"))
            .drop("__mid", "__first", "__before"))


def parse_saved_counts(lines: DataFrame, on_invalid: str = "fail", line_col: str = "line",
                       keep: list[str] | None = None,
                       observation: Observation | None = None) -> DataFrame:
    """Saved ``name<TAB>count`` lines -> ``(*keep, name, cnt BIGINT)``.

    A count is an optional sign and ASCII digits fitting 64 bits.  With
    ``on_invalid='fail'`` the first invalid line fails the job; ``'drop'``
    leaves invalid lines out, and ``observation`` records how many there were.
    """
    if on_invalid not in COUNT_MODES:
        raise ValueError(f"on_invalid must be one of {COUNT_MODES}, got {on_invalid!r}")
    keep = [c for c in (keep if keep is not None else lines.columns) if c != line_col]
    name, text = count_fields(F.col(line_col))
    df = lines.select(*keep, F.col(line_col), name.alias("name"),
                      parse_count(text).alias("cnt"))
    if observation is not None:
        df = df.observe(observation, F.count_if(F.col("cnt").isNull()).alias("invalid_lines"),
                        F.count_if(F.col("cnt").isNotNull()).alias("valid_lines"))
    if on_invalid == "fail":
        df = df.filter(F.when(F.col("cnt").isNotNull(), F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("invalid saved count line: "), F.col(line_col)))))
    else:
        df = df.filter(F.col("cnt").isNotNull())
    return df.select(*keep, "name", "cnt")


def read_counts(spark: SparkSession, paths: str | list[str], on_invalid: str = "fail",
                key: str = "name", count: str = "cnt") -> DataFrame:
    """Read saved ``key<TAB>count`` text files back as ``(key, count BIGINT)``."""
    parsed = parse_saved_counts(read_lines(spark, paths, lf_only=True), on_invalid=on_invalid, keep=[])
    return parsed.select(F.col("name").alias(key), F.col("cnt").alias(count))
