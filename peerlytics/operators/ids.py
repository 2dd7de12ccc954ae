"""Ordered ids for appended rows, without a global single-partition sort.

New rows get ``base + k`` for the k-th smallest arrival order ``seq``.  A plain
``row_number()`` over the whole batch would move it into one task; instead the
batch is cut into ranges of ``seq``, the small table of per-range counts is
prefix-summed (one row per range), and each range numbers its own rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEQ_BUCKET_WIDTH = 1 << 20

_B = "__id_bucket"


def assign_ids(
    rows: DataFrame,
    seq: str,
    base: Column | int,
    base_source: DataFrame | None = None,
    out: str = "id",
    width: int = SEQ_BUCKET_WIDTH,
) -> DataFrame:
    """Add ``out`` = base + rank of ``seq`` (1, 2, ...) to ``rows``; ``seq`` must be unique.

    ``base`` is either a constant or an aggregate expression evaluated over
    ``base_source`` (for example ``max(id)`` of the stored table; NULL counts as 0).
    Ids are dense above the base and rise with ``seq``.
    """
    bucketed = rows.withColumn(_B, F.floor(F.col(seq) / F.lit(width)).cast("long"))
    counts = bucketed.groupBy(_B).agg(F.count(F.lit(1)).alias("__n")).select(
        F.lit(1).alias("__rank"), _B, "__n"
    )
    if base_source is None:
        anchor_value = F.lit(base if isinstance(base, int) else None).cast("long")
        anchor = counts.sparkSession.range(1).select(
            F.lit(0).alias("__rank"), F.lit(None).cast("long").alias(_B), anchor_value.alias("__n")
        )
    else:
        anchor = base_source.agg(F.coalesce(base.cast("long"), F.lit(0).cast("long")).alias("__n")).select(
            F.lit(0).alias("__rank"), F.lit(None).cast("long").alias(_B), "__n"
        )
    # One row per range plus the anchor: a single-partition window over a table
    # whose size is (seq span / width), not the batch size.
    running = Window.orderBy("__rank", _B).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        anchor.unionByName(counts)
        .withColumn("__offset", F.coalesce(F.sum("__n").over(running), F.lit(0)))
        .where(F.col("__rank") == 1)
        .select(_B, "__offset")
    )
    within = Window.partitionBy(_B).orderBy(F.col(seq))
    return (
        bucketed.join(offsets, on=_B, how="inner")
        .withColumn(out, (F.col("__offset") + F.row_number().over(within)).cast("long"))
        .drop(_B, "__offset")
    )
