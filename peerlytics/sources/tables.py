"""Typed access to the school tables stored as Parquet.

Each table lives at ``<folder>/<name>.parquet`` (a file or a folder of parts).
Reads apply the declared schema, so a file whose physical types drift fails at
scan time instead of silently changing a report, and Parquet column pruning and
filter pushdown work as usual.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from peerlytics.schema import SCHEMAS, TABLES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table by its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


@dataclass(frozen=True)
class Dataset:
    """The ten school tables as lazy DataFrames."""

    peers: DataFrame
    tasks: DataFrame
    checks: DataFrame
    p2p: DataFrame
    verter: DataFrame
    transferred_points: DataFrame
    friends: DataFrame
    recommendations: DataFrame
    xp: DataFrame
    time_tracking: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def replace(self, **tables: DataFrame) -> "Dataset":
        values = {name: self.table(name) for name in TABLES}
        values.update(tables)
        return Dataset(**values)

    def items(self):
        return [(name, self.table(name)) for name in TABLES]


def read_dataset(spark: SparkSession, folder: str) -> Dataset:
    """All ten tables of one folder; nothing is read until a query runs."""
    return Dataset(**{name: read_table(spark, folder, name) for name in TABLES})
