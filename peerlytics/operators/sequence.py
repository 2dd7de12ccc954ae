"""Ordered carry within a key, without putting a hot key in one task.

Many rules look at a neighbour in an ordered log: the previous turnstile state
of a badge, a review's previous label, the next exit after an entry, the first
attempt of a run.  A plain window ``partitionBy(key).orderBy(id)`` sends every
row of a key to a single task, and one shared badge can hold a large share of
the log.

:func:`carry` splits each key into ranges of the order column (buckets of
``width`` consecutive values).  The window runs per (key, bucket), so no task
holds more than one bucket of a key; a second, much smaller pass over one
summary row per (key, bucket) supplies the value that crosses bucket borders.
Both passes are ordinary window and aggregate plans, and the join back uses the
partitioning the first window already produced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Width of an order bucket.  With dense ids, a key that owns a third of a log
# still spreads over (ids / width) tasks, and the border pass sees one row per
# bucket.
ORDER_BUCKET_WIDTH = 1 << 20

_BUCKET = "__carry_bucket"
_VALUE = "__carry_value"
_INNER = "__carry_inner"
_OUTER = "__carry_outer"


def carry(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value: Column,
    out: str,
    *,
    backward: bool = False,
    inclusive: bool = False,
    width: int = ORDER_BUCKET_WIDTH,
) -> DataFrame:
    """Add ``out``: the nearest non-NULL ``value`` before each row within ``keys``.

    Rows are ordered by ``order`` (unique within a key).  Forward looks at
    earlier rows, ``backward=True`` at later ones; ``inclusive`` lets a row see
    its own value.  ``out`` is NULL when no such row exists.  Key columns
    may be NULL; NULL keys form a group of their own.
    """
    df, keys, restore = _non_null_keys(df, list(keys))
    base = df.withColumn(_BUCKET, F.floor(F.col(order) / F.lit(width)).cast("long")).withColumn(
        _VALUE, value
    )
    direction = F.col(order).desc() if backward else F.col(order).asc()
    inner_frame = (
        Window.partitionBy(*keys, _BUCKET)
        .orderBy(direction)
        .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    )
    inner = base.withColumn(_INNER, F.last(_VALUE, ignorenulls=True).over(inner_frame))

    pick = F.min if backward else F.max
    edge = pick(F.when(F.col(_VALUE).isNotNull(), F.struct(F.col(order).alias("o"), F.col(_VALUE).alias("v"))))
    outer_frame = (
        Window.partitionBy(*[f"__k{i}" for i in range(len(keys))])
        .orderBy(F.col(_BUCKET).desc() if backward else F.col(_BUCKET).asc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    borders = (
        base.groupBy(*keys, _BUCKET)
        .agg(edge.alias("__edge"))
        .select(*[F.col(k).alias(f"__k{i}") for i, k in enumerate(keys)], _BUCKET, "__edge")
        .select(
            *[f"__k{i}" for i in range(len(keys))],
            _BUCKET,
            F.last(F.col("__edge.v"), ignorenulls=True).over(outer_frame).alias(_OUTER),
        )
        .select(*[F.col(f"__k{i}").alias(k) for i, k in enumerate(keys)], _BUCKET, _OUTER)
    )
    joined = inner.join(borders, on=[*keys, _BUCKET], how="left")
    result = joined.withColumn(out, F.coalesce(F.col(_INNER), F.col(_OUTER))).drop(
        _BUCKET, _VALUE, _INNER, _OUTER
    )
    return restore(result)


def highest_before(
    df: DataFrame, keys: Sequence[str], order: str, value: str, out: str, *, width: int = ORDER_BUCKET_WIDTH
) -> DataFrame:
    """Add ``out``: the greatest ``value`` of all earlier rows within ``keys`` (never NULL), or NULL for the first row.

    Split into ranges of ``order`` like :func:`carry`.
    """
    earlier = (Window.unboundedPreceding, -1)
    base = df.withColumn(_BUCKET, F.floor(F.col(order) / F.lit(width)).cast("long"))
    inner = base.withColumn(_INNER, F.max(value).over(Window.partitionBy(*keys, _BUCKET).orderBy(order).rowsBetween(*earlier)))
    borders = base.groupBy(*keys, _BUCKET).agg(F.max(value).alias(_VALUE)).select(
        *keys, _BUCKET, F.max(_VALUE).over(Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(*earlier)).alias(_OUTER)
    )
    return inner.join(borders, [*keys, _BUCKET]).withColumn(out, F.greatest(_INNER, _OUTER)).drop(_BUCKET, _INNER, _OUTER)


_FILLERS = {
    "string": "",
    "bigint": 0,
    "int": 0,
    "smallint": 0,
    "tinyint": 0,
    "boolean": False,
    "double": 0.0,
    "float": 0.0,
}


def _non_null_keys(df: DataFrame, keys: list[str]):
    """Replace nullable keys by (is NULL, value or filler) pairs so that equi-joins match NULL keys.

    Returns the widened frame, the key columns to use and a function that drops
    the helper columns again.
    """
    nullable = {f.name: f for f in df.schema.fields if f.name in keys and f.nullable}
    if not nullable:
        return df, keys, lambda result: result
    used: list[str] = []
    helpers: list[str] = []
    for k in keys:
        if k not in nullable:
            used.append(k)
            continue
        dtype = nullable[k].dataType.simpleString()
        if dtype == "date":
            filler = F.date_from_unix_date(F.lit(0))
        elif dtype in _FILLERS:
            filler = F.lit(_FILLERS[dtype]).cast(dtype)
        else:
            raise TypeError(f"unsupported nullable key type {dtype} for {k}")
        flag, value = f"__null_{k}", f"__key_{k}"
        df = df.withColumn(flag, F.col(k).isNull()).withColumn(value, F.coalesce(F.col(k), filler))
        used += [flag, value]
        helpers += [flag, value]
    return df, used, lambda result: result.drop(*helpers)


def previous(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value: Column,
    out: str,
    *,
    width: int = ORDER_BUCKET_WIDTH,
) -> DataFrame:
    """Add ``out``: ``value`` of the immediately preceding row within ``keys``.

    Unlike :func:`carry`, a NULL value of the previous row is returned as NULL;
    ``out`` is a struct with the single field ``v`` so that "no previous row"
    (``out`` NULL) differs from "previous value NULL" (``out.v`` NULL).
    """
    return carry(df, keys, order, F.struct(value.alias("v")), out, width=width)


def run_starts(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value: str,
    out: str,
    *,
    width: int = ORDER_BUCKET_WIDTH,
) -> DataFrame:
    """Add ``out``: the ``order`` value of the first row of each row's run.

    A run is a maximal stretch of consecutive rows (by ``order``, within
    ``keys``) whose ``value`` is equal, NULL counting as equal to NULL.  Grouping
    by (keys, value, out) then gives one group per run, so run lengths become a
    plain aggregate with map-side combine.

    One window pass per (key, order range) finds runs inside each range; a pass
    over one summary row per range stitches runs that cross range borders (a
    run may span many ranges).
    """
    df, keys, restore = _non_null_keys(df, list(keys))
    base = df.withColumn(_BUCKET, F.floor(F.col(order) / F.lit(width)).cast("long"))
    within = Window.partitionBy(*keys, _BUCKET).orderBy(F.col(order))
    prev = F.lag(F.struct(F.col(value).alias("v")), 1).over(within)
    marked = base.withColumn("__boundary", prev.isNull() | ~prev["v"].eqNullSafe(F.col(value)))
    marked = marked.withColumn(
        "__inner",
        F.max(F.when(F.col("__boundary"), F.col(order))).over(
            within.rowsBetween(Window.unboundedPreceding, 0)
        ),
    )
    ranges = marked.groupBy(*keys, _BUCKET).agg(
        F.min(order).alias("__first_o"),
        F.min(F.struct(F.col(order).alias("o"), F.col(value).alias("v"))).alias("__first"),
        F.max(F.struct(F.col(order).alias("o"), F.col(value).alias("v"))).alias("__last"),
        F.count_if("__boundary").alias("__runs"),
        F.max(F.when(F.col("__boundary"), F.col(order))).alias("__last_start"),
    )
    across = Window.partitionBy(*keys).orderBy(_BUCKET)
    before = F.lag("__last", 1).over(across)
    ranges = ranges.withColumn(
        "__cont", before.isNotNull() & before["v"].eqNullSafe(F.col("__first.v"))
    )
    # Where the last run of a range starts, if the range decides it itself;
    # NULL for a single-run range that continues the previous one.
    anchor = F.when(F.col("__runs") > 1, F.col("__last_start")).when(~F.col("__cont"), F.col("__first_o"))
    ranges = ranges.withColumn("__anchor", anchor).withColumn(
        "__inherited",
        F.last("__anchor", ignorenulls=True).over(across.rowsBetween(Window.unboundedPreceding, -1)),
    )
    ranges = ranges.select(
        *keys,
        _BUCKET,
        "__first_o",
        F.when(F.col("__cont"), F.col("__inherited")).otherwise(F.col("__first_o")).alias("__first_run_start"),
    )
    joined = marked.join(ranges, on=[*keys, _BUCKET], how="inner")
    result = joined.withColumn(
        out,
        F.when(F.col("__inner") == F.col("__first_o"), F.col("__first_run_start")).otherwise(F.col("__inner")),
    ).drop(_BUCKET, "__boundary", "__inner", "__first_o", "__first_run_start")
    return restore(result)
