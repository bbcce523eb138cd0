"""Named reports, whole jobs and models.

* ``ad_reports``, ``timeline_reports``, ``word_reports``, ``topic_reports``, ``count_reports`` -
  ``(spark, data_dir) -> DataFrame`` reports over the Parquet tables, each
  with a DuckDB statement of the same result beside it.
* ``jobs`` - file-to-file jobs: the report, the daily run and restatement,
  the two-stage ranking, word counts and the event-table ingest.
* ``output_reports`` - reports that run a writing job and read its output
  back, so the result shows what was really written.
* ``models`` - the click propensity model and user segments (MLlib).
"""
