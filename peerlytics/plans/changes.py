"""What changed between two exports of the school, and how to bring a stored copy up to date.

Most of an export is what it was the day before.  So each table's keys are first cut
into ranges, and only one checksum per range is compared; rows are looked at, and
shuffled, only in the ranges whose checksums differ.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peerlytics.schema import SCHEMAS, TABLES, row_key_column
from peerlytics.session import materialize, new_run_folder
from peerlytics.sources.tables import Dataset, read_table, table_path

RANGES = 16_384
BLOCK = 1024
ADDED, CHANGED, REMOVED = "added", "changed", "removed"


def _range(key: str, highest: int | None) -> Column:
    """The range that a key lies in: neighbouring ids together, names by hash.  There are about RANGES at most."""
    if highest is None:
        return F.pmod(F.xxhash64(key), F.lit(RANGES))
    width = max(1, -(-highest // RANGES))
    return F.when(F.col(key).between(0, highest), F.floor(F.col(key) / width)).otherwise(F.lit(-1))


def _fingerprint(columns: list[str]) -> Column:
    """64 bits for a row; where it has NULLs counts too, since the hash itself passes over them."""
    return F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])


def _block(key: str, kind: str) -> Column:
    """What rows are dealt out by: neighbouring ids stay together, so that they compress well on their way."""
    return F.coalesce(F.floor(F.col(key) / BLOCK), F.lit(-1)) if kind == "bigint" else F.coalesce(key, F.lit(""))


def _checksums(rows: DataFrame, at: Column, name: str) -> DataFrame:
    total = F.sum(_fingerprint(rows.columns).cast("decimal(38,0)"))
    return rows.groupBy(at.alias("range")).agg(F.struct(F.count(F.lit(1)), total).alias(name))


def _compared(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """The rows of ``after`` for every key whose set of distinct rows differs, and one row for each such key that is gone.

    Added are ``__change`` and ``__first`` (true for one row of each key).  Rows are dealt out once, those
    of ``before`` as fingerprints only, and everything else happens where they then are.
    """
    highest, kind = None, dict(before.dtypes)[key]
    if kind == "bigint":
        highest = max(df.agg(F.max(key)).first()[0] or 0 for df in (before, after))
        highest = max(highest, 0)
    at = _range(key, highest)
    sums = _checksums(before, at, "old").join(_checksums(after, at, "new"), "range", "full")
    differing = F.broadcast(materialize(sums.where(~F.col("old").eqNullSafe(F.col("new"))).select("range")))
    inside = lambda df: df.withColumn("__at", at).join(differing, F.col("__at") == F.col("range"), "left_semi")
    old = inside(before).select(key, _fingerprint(before.columns).alias("__print"))
    new = inside(after).select(*after.columns)
    dealt = new.unionByName(old, allowMissingColumns=True).repartition(_block(key, kind).alias("__block"))
    dealt = dealt.withColumn("__now", F.col("__print").isNull()).withColumn("__print", F.coalesce("__print", _fingerprint(after.columns)))
    block = _block(key, kind)
    same_key, same_row = Window.partitionBy(block, key), Window.partitionBy(block, key, "__print")
    rows = dealt.withColumns({"__old": F.bool_or(~F.col("__now")).over(same_row), "__new": F.bool_or("__now").over(same_row)})
    keys = rows.withColumns({
        "__was": F.bool_or("__old").over(same_key),
        "__is": F.bool_or("__new").over(same_key),
        "__differs": F.bool_or(F.col("__old") != F.col("__new")).over(same_key),
        "__first": F.row_number().over(same_key.orderBy(F.col("__now").desc())) == 1,
    })
    change = F.when(~F.col("__was"), ADDED).when(~F.col("__is"), REMOVED).otherwise(CHANGED)
    return keys.where("__differs AND (__now OR __first)").select(*after.columns, change.alias("__change"), "__first")


def table_changes(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """(key, change) for every key whose set of distinct rows differs; NULL equals NULL.

    ``added`` keys are only in ``after``, ``removed`` ones only in ``before``, and all others ``changed``.
    """
    return _compared(before, after, key).where("__first").select(key, F.col("__change").alias("change"))


def write_changes(before: Dataset, after: Dataset, folder: str) -> DataFrame:
    """Compare two exports and write what a copy of the first needs to follow; returns (table_name, row_key, change).

    For each table, ``<folder>/keys/<table>.parquet`` lists the keys with a change and
    ``<folder>/rows/<table>.parquet`` holds all rows that keys added or changed have now.
    """
    spark = before.peers.sparkSession
    staged = new_run_folder(spark, "export-changes")
    summary = []
    for name in TABLES:
        key = row_key_column(name)
        _compared(before.table(name), after.table(name), key).write.parquet(table_path(staged, name))
        compared = spark.read.parquet(table_path(staged, name))
        keys = compared.where("__first").select(key, F.col("__change").alias("change"))
        keys.write.mode("overwrite").parquet(table_path(f"{folder}/keys", name))
        compared.where(F.col("__change") != REMOVED).select(*after.table(name).columns).write.mode("overwrite").parquet(table_path(f"{folder}/rows", name))
        keys = spark.read.parquet(table_path(f"{folder}/keys", name))
        summary.append(keys.select(F.lit(name).alias("table_name"), F.col(key).cast("string").alias("row_key"), "change"))
    return reduce(DataFrame.unionByName, summary)


def _without_keys(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    listed = keys.select(F.col(key).alias("__key"))
    return rows.join(listed, F.col(key).eqNullSafe(F.col("__key")), "left_anti")


def apply_changes(copy: Dataset, folder: str, target: str) -> None:
    """Write the ten tables of ``copy`` with the changes of ``folder`` to ``target``, another folder than the copy's."""
    spark = copy.peers.sparkSession
    for name in TABLES:
        keys = spark.read.schema(f"{row_key_column(name)} {SCHEMAS[name].fields[0].dataType.simpleString()}").parquet(
            table_path(f"{folder}/keys", name)
        )
        kept = _without_keys(copy.table(name), keys, row_key_column(name))
        kept.unionByName(read_table(spark, f"{folder}/rows", name)).write.mode("overwrite").parquet(table_path(target, name))
