"""Data sources and sinks: Parquet tables, JSON Lines, a message broker and a database."""
