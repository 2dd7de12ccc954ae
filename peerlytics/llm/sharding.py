"""Shards for documents by a weighted hash tree of regions, racks and shards."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerlytics.llm.columns import free_name
from peerlytics.llm.numbering import numbered

Tree = Mapping[str, Mapping[str, Mapping[int, float]]]

#: Region, rack and shard, with the shard's weight.
EIGHT_SHARDS: Tree = {
    "region-a": {"rack-a": {0: 1.0, 1: 1.0}, "rack-b": {2: 1.0, 3: 1.0}},
    "region-b": {"rack-a": {4: 1.0, 5: 1.0}, "rack-b": {6: 1.0, 7: 1.0}},
}
#: The same with one shard more, in a region of its own: rows move only into that shard.
NINE_SHARDS: Tree = {**EIGHT_SHARDS, "region-c": {"rack-a": {8: 1.0}}}


def with_shard(rows: DataFrame, key: str, tree: Tree, out: str = "shard") -> DataFrame:
    """`rows` with the shard of each row's `key` in column `out`, which takes the place of one of that name.

    At each level every child draws an exponential number from a hash of the key and its own name,
    divided by its weight (the sum of the weights below it); the smallest draw wins. If a child's
    weight rises, rows move only into it, and if it falls, only out of it; draws below other
    children stay as they are. Equal keys share a shard, so do null keys. Weights are positive.
    """
    weight = lambda node: sum(map(weight, node.values())) if isinstance(node, Mapping) else float(node)
    regions = {name: weight(racks) for name, racks in tree.items()}
    region, rack = free_name(rows, "region"), free_name(rows, "rack")
    chosen = rows.withColumn(region, _draw(key, "", regions))
    racks = [(F.col(region) == r, _draw(key, r, {x: weight(s) for x, s in below.items()})) for r, below in tree.items()]
    chosen = chosen.withColumn(rack, _first_true(racks))
    shards = [
        ((F.col(region) == r) & (F.col(rack) == x), _draw(key, f"{r}/{x}", s))
        for r, below in tree.items()
        for x, s in below.items()
    ]
    return chosen.withColumn(out, _first_true(shards).cast("int")).drop(region, rack)


def _draw(key: str, above: str, children: Mapping) -> Column:
    draws = []
    for name, weight in children.items():
        unit = (F.shiftrightunsigned(F.xxhash64(F.col(key), F.lit(f"{above}/{name}")), 11) + F.lit(0.5)) / F.lit(2.0**53)
        draws.append(F.struct((-F.log(unit) / F.lit(float(weight))).alias("draw"), F.lit(name).alias("name")))
    return (F.least(*draws) if len(draws) > 1 else draws[0])["name"]


def _first_true(cases: list[tuple[Column, Column]]) -> Column:
    return F.coalesce(*(F.when(condition, value) for condition, value in cases))


def sharded(documents: DataFrame, tree: Tree = EIGHT_SHARDS, grown: Tree = NINE_SHARDS) -> DataFrame:
    """One row per document: size and checksum of its text, its shard and place there, and its shard in `grown`.

    `size` is the text's UTF-8 bytes and 1 more; a null text has none and the checksum of an empty
    one. `slot` counts from 0 without gaps in each shard. Documents with equal ids share a shard. Texts may
    have any length, other columns aren't looked at, and an empty table gives an empty one.
    """
    sized = documents.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    placed = with_shard(with_shard(sized, "doc_id", tree), "doc_id", grown, "grown_shard")
    return numbered(placed, "shard", "doc_id", "slot").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def write_shards(documents: DataFrame, path: str, tree: Tree = EIGHT_SHARDS) -> str:
    """Writes all columns of the documents as Parquet, in one folder for each shard.

    Returns the name of the folders' column: `shard`, or one like it if the documents have such a column.
    """
    shard = free_name(documents, "shard")
    with_shard(documents, "doc_id", tree, shard).write.partitionBy(shard).parquet(path)
    return shard
