"""Readers and writers: Parquet tables, text lines, saved counts, SequenceFiles."""
