"""Data sources and sinks: message topics, date-partitioned Parquet tables and databases."""
