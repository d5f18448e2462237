"""Readers and writers for warehouse tables, text and CSV files, TFRecord shards and date-partitioned tables."""
