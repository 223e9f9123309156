"""Data sources and sinks: landing directories, Parquet tables and scratch storage."""
