"""Writers: raw tab-separated text, ``(word,count)`` tuples, SequenceFiles.

Text sinks go through ``DataFrame.write.text`` so nothing is quoted, escaped
or trimmed.  The default save mode is ``errorifexists``: a job refuses to
replace earlier output unless ``mode='overwrite'`` is asked for, and then
only after :func:`adtally.sources.paths.check_output` has made sure the
output cannot destroy an input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtally.sources.paths import check_output

INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1

# Writable classes named in the SequenceFile header.
SEQUENCE_KEY_CLASS = "org.apache.hadoop.io.IntWritable"
SEQUENCE_VALUE_CLASS = "org.apache.hadoop.io.Text"


def text_cell(c: Column) -> Column:
    """A value as raw text; NULL becomes an empty string so fields keep their place."""
    return F.coalesce(c.cast("string"), F.lit(""))


def tsv_lines(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows joined by single tabs into ``line``."""
    columns = columns or df.columns
    return df.select(F.concat_ws("\t", *[text_cell(F.col(c)) for c in columns]).alias("line"))


def write_tsv(df: DataFrame, path: str, mode: str = "errorifexists",
              order_by: list[Column | str] | None = None, single_file: bool = False,
              sort_within_files: list[str] | None = None,
              inputs: list[str] | None = None) -> None:
    """Write rows as ``a<TAB>b<TAB>...`` lines with no header or quoting.

    ``order_by`` sorts globally; with ``single_file`` the one file holds the
    total order.  ``sort_within_files`` sorts each part file by its keys
    without a global sort.  ``inputs`` are checked against ``path`` before
    anything is written.
    """
    if inputs:
        check_output(df.sparkSession, inputs, path)
    line = F.concat_ws("\t", *[text_cell(F.col(c)) for c in df.columns]).alias("line")
    if single_file:
        # One task sorts and writes the file (spilling if need be), so the order does not
        # depend on how earlier partitions are put together.
        df = df.repartition(1)
        if order_by:
            df = df.sortWithinPartitions(*order_by)
    elif order_by:
        df = df.orderBy(*order_by)
    elif sort_within_files:
        df = df.sortWithinPartitions(*sort_within_files)
    df.select(line).write.mode(mode).text(path)


def tuple_lines(df: DataFrame, word: str = "word", count: str = "cnt") -> DataFrame:
    """``(word,count)`` lines, the word raw even when empty or holding tabs."""
    return df.select(F.concat(F.lit("("), text_cell(F.col(word)), F.lit(","),
                              text_cell(F.col(count)), F.lit(")")).alias("line"))


def write_tuples(df: DataFrame, path: str, mode: str = "errorifexists", word: str = "word",
                 count: str = "cnt") -> None:
    """Write pairs as unordered ``(word,3)`` lines."""
    tuple_lines(df, word, count).write.mode(mode).text(path)


def sequence_rejects(df: DataFrame, key: str = "key", value: str = "value") -> Column:
    """Why a row cannot become an (IntWritable, Text) record; NULL when it can."""
    k, v = F.col(key), F.col(value)
    return (F.when(k.isNull(), "null_key")
             .when((k < INT_MIN) | (k > INT_MAX), "key_out_of_int_range")
             .when(v.isNull(), "null_value"))


def write_sequence_file(df: DataFrame, path: str, key: str = "key",
                        value: str = "value") -> DataFrame:
    """Write ``(key, value)`` rows as a SequenceFile of IntWritable keys and Text values.

    Rows whose key is NULL or outside 32 bits, or whose value is NULL, are
    not written; they are returned with a ``reason`` so the caller can keep
    them.  Repeated keys are all written.  The output is a folder of part
    files, one per task; an existing output fails the write.  This is the
    one batch writer that passes rows through Python: SequenceFiles have no
    DataFrame writer.
    """
    tagged = df.select(F.col(key).alias("key"), F.col(value).alias("value"),
                       sequence_rejects(df, key, value).alias("reason"))
    accepted = tagged.filter(F.col("reason").isNull()).select(
        F.col("key").cast("int").alias("key"), "value")
    accepted.rdd.map(lambda r: (int(r[0]), r[1])).saveAsSequenceFile(path)
    return tagged.filter(F.col("reason").isNotNull())


SEQUENCE_SCHEMA = T.StructType([T.StructField("key", T.IntegerType()),
                                T.StructField("value", T.StringType())])


def read_sequence_file(spark: SparkSession, path: str) -> DataFrame:
    """Read (IntWritable, Text) SequenceFiles back as ``(key INT, value STRING)``."""
    rdd = spark.sparkContext.sequenceFile(path, SEQUENCE_KEY_CLASS, SEQUENCE_VALUE_CLASS)
    return spark.createDataFrame(rdd, SEQUENCE_SCHEMA)
