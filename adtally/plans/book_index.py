"""A search index over books: for each word, the books and lines that hold it.

The index is a folder with two Parquet tables.  ``words`` holds the lists of lines, partitioned by load and by a hash of
the word, and sorted by word, so a look-up reads a few row groups of one partition per load.  ``books`` says which load holds
the current entries of each book.  It is written last: until then, readers see the index as it was.
"""

from __future__ import annotations

import os
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from adtally.operators.words import strip_marks, tokenize
from adtally.session import scratch_path
from adtally.sources.tables import read_table
from adtally.streaming.sinks import folder_numbers

#: Partitions that the words of one load are spread over.
PARTS = 32

#: Bytes of text that one task splits into words.  Sorting the words takes about thirty times as much memory.
TASK_BYTES = 4 << 20

#: Neighbouring lines of a book that go to the same task, so that a long book is shared by many.
SLICE_LINES = 2000


@F.pandas_udf(StringType())
def _composed(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: text and unicodedata.normalize("NFC", text))


def _plain(text: Column) -> Column:
    """A token, or a whole line of them, in lower case and with accents composed."""
    lower = F.lower(text)
    # Only texts with other than ASCII characters can change, so only they are sent to Python.
    return F.coalesce(_composed(F.when(lower.rlike(r"[^\x00-\x7F]"), lower)), lower)


def index_word(token: Column) -> Column:
    """A token as it stands in the index: lower case, accents composed, no ASCII marks at its ends."""
    return strip_marks(_plain(token))


def word_lines(lines: DataFrame, tasks: int) -> DataFrame:
    """``(word, src_file, line_nos)``: the lines of each book that hold a word, ascending, each once.

    Words are those of :func:`index_word`, but case and accents are settled once per line, before it is split: neither reaches
    across white space.  A task sorts all of its words, so the lines are first dealt to ``tasks`` tasks, in slices of books.
    """
    slices = lines.repartition(tasks, "src_file", F.floor(F.col("line_no") / SLICE_LINES))
    tokens = tokenize(slices.withColumn("line", _plain(F.col("line"))), "whitespace", keep=["src_file", "line_no"])
    return (tokens.select(strip_marks(F.col("token")).alias("word"), "src_file", "line_no").where("word <> ''")
            .groupBy("word", "src_file").agg(F.array_sort(F.collect_set("line_no")).alias("line_nos")))


def _part(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(PARTS)).cast("int")


def index_books(lines: DataFrame, index_dir: str) -> None:
    """Index whole books ``(src_file, line_no, line)``; books indexed before get new entries, others keep theirs.

    A run that stopped halfway is not seen by readers, and the next run writes over it.  One run may write at a time.
    """
    spark = lines.sparkSession
    load = max(folder_numbers(spark, os.path.join(index_dir, "books"), "load"), default=-1) + 1
    order = ["part", "word", "src_file"]
    books = lines.groupBy("src_file").agg(F.sum(F.octet_length("line")).alias("bytes")).persist()
    tasks = (books.agg(F.sum("bytes")).first()[0] or 0) // TASK_BYTES + 1
    (word_lines(lines, tasks).withColumn("part", _part(F.col("word"))).repartitionByRange(*order).sortWithinPartitions(*order)
     .write.mode("overwrite").partitionBy("part").parquet(os.path.join(index_dir, "words", f"load={load}")))
    books.select("src_file").hint("rebalance").write.mode("overwrite").parquet(os.path.join(index_dir, "books", f"load={load}"))
    books.unpersist()


def read_index(spark: SparkSession, index_dir: str) -> DataFrame:
    """The current entries ``(word, src_file, line_nos)`` of all books, with their ``part``."""
    books = spark.read.parquet(os.path.join(index_dir, "books")).groupBy("src_file").agg(F.max("load").alias("load"))
    return (spark.read.parquet(os.path.join(index_dir, "words")).join(books, ["src_file", "load"])
            .select("word", "src_file", "line_nos", "part"))


def search(spark: SparkSession, index_dir: str, words: list[str]) -> DataFrame:
    """The lines ``(src_file, line_no)`` that hold all of ``words``, however these are written.

    Reads only the partitions that the words fall into.  Words without any letter or digit are in no index and are ignored; without
    other words, nothing is found.
    """
    asked = spark.createDataFrame([(word,) for word in words], "word string").select(index_word(F.col("word")).alias("word"))
    asked = asked.where("word <> ''").distinct().select("word", _part(F.col("word")).alias("part")).collect()
    found = read_index(spark, index_dir).where(F.col("part").isin([a.part for a in asked]) & F.col("word").isin([a.word for a in asked]))
    lists = found.groupBy("src_file").agg(F.collect_list("line_nos").alias("lists")).where(F.size("lists") == len(asked))
    shared = F.reduce("lists", F.get("lists", F.lit(0)), F.array_intersect)
    return lists.select("src_file", F.explode(shared).alias("line_no"))


def corpus_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all books and return the written index."""
    index_dir = scratch_path(spark, "corpus-index")
    index_books(read_table(spark, data_dir, "text_lines"), index_dir)
    return read_index(spark, index_dir).drop("part")


CORPUS_INDEX_SQL = r"""
WITH tokens AS (
  SELECT src_file, line_no, nfc_normalize(lower(unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')))) AS token FROM text_lines
),
words AS (
  SELECT DISTINCT src_file, line_no,
         regexp_replace(regexp_replace(token, '^[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+', ''),
                        '[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+$', '') AS word FROM tokens
)
SELECT word, src_file, list(line_no ORDER BY line_no) AS line_nos FROM words WHERE word <> '' GROUP BY word, src_file"""
