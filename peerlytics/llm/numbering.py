"""Gapless numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CELLS = 1024


def numbered(rows: DataFrame, group: str, key: str, out: str) -> DataFrame:
    """`rows` with `out`: 0, 1, 2 ... within each `group` (never null), in an order that hashes of `key` decide.

    A group is cut into 1024 cells by the key's hash. Cells number their own rows, from where the
    counts of the cells before them end, so no task sorts a whole group.
    """
    cells = rows.withColumn("_cell", F.pmod(F.xxhash64(F.col(key), F.lit("cell")), F.lit(CELLS)).cast("int"))
    counts = cells.groupBy(group, "_cell").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(group).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(group, "_cell", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(group, "_cell").orderBy(key)
    return (
        cells.join(offsets, [group, "_cell"])
        .withColumn(out, (F.col("_offset") + F.row_number().over(within) - 1).cast("long"))
        .drop("_cell", "_offset")
    )
