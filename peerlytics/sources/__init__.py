"""Readers and writers of the school tables: Parquet tables and CSV exchange."""

from peerlytics.sources.tables import Dataset, read_dataset, read_table

__all__ = ["Dataset", "read_dataset", "read_table"]
