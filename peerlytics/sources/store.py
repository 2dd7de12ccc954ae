"""Appending to the school tables without rewriting them.

A table is its read-only base (the stored Parquet table) plus the batches
appended by write jobs.  Appended rows live under ``<root>/<table>/`` in one
folder per batch (``batch_id=batch-<id>``, so that ids stay text whatever they look
like): re-running a batch after a failure replaces that batch's rows instead of
adding them twice, and a half-written batch is never visible because the output
committer publishes files only when their job commits.  A batch without rows
leaves an empty file with the columns, so it reads back as an empty table.

Appended files may carry provenance columns (such as the command ``seq`` that
produced a row); readers of the table select the declared columns only.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlytics.schema import SCHEMAS, TABLES
from peerlytics.sources.tables import Dataset, read_table, table_path

BATCH = "batch_id"


def _tag(batch_id: int | str) -> str:
    return f"batch-{batch_id}"


class AppendLog:
    def __init__(self, spark: SparkSession, root: str, base: Dataset):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def appended(self, table: str) -> DataFrame | None:
        """All appended rows of a table with their provenance columns, or None before the first append."""
        try:
            return self.spark.read.parquet(self.path(table))
        except AnalysisException:
            return None

    def table(self, name: str, before: int | str | None = None) -> DataFrame:
        """The current table: base rows followed by the appended batches.

        ``before`` leaves out that batch (and is how a re-run of a batch sees
        the tables as they were when the batch first ran).
        """
        base = self.base.table(name)
        extra = self.appended(name)
        if extra is None:
            return base
        if before is not None:
            extra = extra.where(F.col(BATCH) != F.lit(_tag(before)))
        columns = [f.name for f in SCHEMAS[name].fields]
        return base.unionByName(extra.select(*columns))

    def current(self, before: int | str | None = None) -> Dataset:
        return Dataset(**{name: self.table(name, before) for name in TABLES})

    def write_result(self, name: str, rows: DataFrame, batch_id: int | str) -> DataFrame:
        """Persist a job result (decisions, rejects) for one batch and return it read back.

        Reading the written copy cuts the lineage: later appends cannot change it.
        """
        path = f"{self.root}/_results/{name}/{BATCH}={_tag(batch_id)}"
        rows.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def append(self, table: str, rows: DataFrame, batch_id: int | str) -> None:
        """Write ``rows`` as batch ``batch_id`` of ``table``; writing the same batch again replaces it."""
        columns = [f.name for f in SCHEMAS[table].fields]
        extra = [c for c in rows.columns if c not in columns and c != BATCH]
        typed = rows.select(
            *[F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[table].fields],
            *extra,
        )
        typed.write.mode("overwrite").parquet(f"{self.path(table)}/{BATCH}={_tag(batch_id)}")

    def batch(self, table: str, batch_id: int | str) -> DataFrame:
        """The rows one batch appended, provenance columns included."""
        extra = self.appended(table)
        if extra is None:
            raise ValueError(f"nothing was appended to {table}")
        return extra.where(F.col(BATCH) == F.lit(_tag(batch_id))).drop(BATCH)

    def has_batch(self, table: str, batch_id: int | str) -> bool:
        extra = self.appended(table)
        return extra is not None and not extra.where(F.col(BATCH) == F.lit(_tag(batch_id))).isEmpty()

    def _refill_root(self, batch_id: int | str) -> str:
        return f"{self.root}/_refills/{_tag(batch_id)}"

    def write_base(self, table: str, rows: DataFrame, batch_id: int | str) -> DataFrame:
        """Write all rows of one table for the refill ``batch_id`` and return them read back."""
        folder = self._refill_root(batch_id)
        rows.write.mode("overwrite").parquet(table_path(folder, table))
        return read_table(self.spark, folder, table)

    def refilled(self, base: Dataset, batch_id: int | str) -> AppendLog:
        """The tables after a refill: ``base`` and nothing appended yet."""
        return AppendLog(self.spark, f"{self._refill_root(batch_id)}/appended", base)
