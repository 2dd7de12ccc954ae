"""Latest row per key as an aggregate.

``max(struct(order..., value...))`` is an ordinary aggregate: each map task
keeps one candidate per key before the shuffle (partial aggregation), so a key
holding a third of all rows still ships only one row per task.  A window with
``row_number`` would shuffle every row of the hot key to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_by(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    values: dict[str, Column | str],
    where: Column | None = None,
) -> DataFrame:
    """One row per key with ``values`` taken from the row that is greatest by ``order``.

    ``order`` is compared lexicographically; rows where ``where`` is false are ignored,
    and keys with no remaining row are absent.  Ties in ``order`` resolve to the
    greatest values, so put a unique column last in ``order`` for a defined winner.
    """
    order_fields = [
        (F.col(o) if isinstance(o, str) else o).alias(f"o{i}") for i, o in enumerate(order)
    ]
    value_fields = [
        (F.col(v) if isinstance(v, str) else v).alias(name) for name, v in values.items()
    ]
    best = F.struct(*order_fields, *value_fields)
    if where is not None:
        best = F.when(where, best)
    picked = df.groupBy(*keys).agg(F.max(best).alias("__best")).where(F.col("__best").isNotNull())
    return picked.select(*keys, *[F.col(f"__best.{name}").alias(name) for name in values])
