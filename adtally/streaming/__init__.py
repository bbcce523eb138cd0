"""Structured Streaming jobs and the topic connectors they use.

* ``topics`` - a topic on Kafka or in a Parquet folder, publishing and reading.
* ``jobs`` - checkpointed streams: running reports and word counts, log
  ingest, topic ingest with deduplication, subscribe-and-log, hourly key
  counts, process-then-commit.
* ``min_batch`` - minimum-size batching per topic partition, streaming and
  as a replay over a recorded topic.
* ``sinks`` - ``foreachBatch`` writers that are idempotent per batch id.
"""
