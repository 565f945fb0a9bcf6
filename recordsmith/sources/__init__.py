"""Readers and writers: CSV, Parquet, JSON Lines, topics, SQL views."""
