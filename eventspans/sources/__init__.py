"""Data sources and sinks: the feed, landing directories, Parquet tables, CSV files and databases."""
