"""adtally: ad event logs, text corpora and keyed message streams on Spark.

The package turns raw daily ad log lines into click-through reports and
rankings, counts words in text corpora, exports keyed texts as SequenceFiles
and runs checkpointed Structured Streaming jobs over keyed message topics.

Layout:

* ``functions`` - column expressions (line parsing, ratio text, tokenizers).
* ``operators`` - ``DataFrame -> DataFrame`` building blocks.
* ``sources``   - readers and writers (text, Parquet tables, SequenceFiles).
* ``plans``     - whole jobs and the named queries built from the blocks.
* ``streaming`` - Structured Streaming jobs with checkpointed recovery.
"""

__version__ = "0.1.0"
