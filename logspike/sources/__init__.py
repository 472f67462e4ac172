"""Data sources and sinks: log files, topics, Parquet tables and databases."""
