"""Groups of near-duplicate documents: an LSH forest proposes, full shingle sets decide.

Two documents are linked if their sets of distinct word shingles have a Jaccard similarity of
`threshold` or more; a component is everything reachable over links. The steps:

1. Every document gets 128 minhashes. Documents with equal sets are one node from here on.
2. In each of 16 trees the nodes are sorted by their own order of eight minhashes. Neighbours in
   that order that share a prefix, and whose sketches look similar enough, are joined. A region
   of the order that holds very many nodes is cut further, in six ways at once.
3. Each cluster of joined nodes is settled exactly: its full shingle sets meet in one place, and
   every pair is decided there by matrix products. A cluster too large for one task is cut into
   blocks, and each pair of blocks is a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlytics.llm.words import mix, slices, words
from peerlytics.operators.components import components
from peerlytics.session import materialize

TREES, LEVELS = 16, 8
HASHES = TREES * LEVELS
DENSE_REGION, WAYS = 50_000, 6
NEIGHBOURS = 3
BLOCK_SHINGLES = 2_000_000
BLOCK_DOCUMENTS = 1_500
_U = np.uint64
_FACTORS = (mix(np.arange(1, HASHES + 1, dtype=np.uint64)) >> _U(32)).astype(np.uint32) | np.uint32(1)


def near_duplicates(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", size: int = 5, threshold: float = 0.8
) -> DataFrame:
    """One row per document: `doc_id`, `n_shingles`, `component_id` (its component's smallest id) and `kept`.

    Words are compared with A-Z in lower case. A text of fewer than `size` words is one shingle; a
    text that is null or has no words has none and is linked with nothing. Ids must be unique and
    are never null; other columns aren't looked at. Without documents the result is empty. A pair
    just at the threshold shares no prefix in any tree with a chance of about one in 100,000, or one in
    30,000 if all its regions are crowded.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    signed = materialize(texts.mapInArrow(_signer(size), _SIGNED))
    filled = signed.where("n_shingles > 0")
    nodes = filled.groupBy("set1", "set2").agg(F.min("doc_id").alias("node"))
    clusters = components(_neighbours(filled.join(nodes.select(F.col("node").alias("doc_id")), "doc_id", "left_semi"), threshold))
    links = _settled(texts, signed, clusters, size, threshold)
    merged = components(links).withColumnsRenamed({"node": "linked", "component": "smallest"})
    named = nodes.join(merged, F.col("node") == F.col("linked"), "left").select(
        "set1", "set2", F.coalesce("smallest", "node").alias("component_id")
    )
    found = filled.join(named, ["set1", "set2"]).select("doc_id", "n_shingles", "component_id")
    alone = signed.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return found.unionByName(alone).withColumn("kept", F.col("doc_id") == F.col("component_id"))


def keep_one_of_each(documents: DataFrame, size: int = 5, threshold: float = 0.8) -> DataFrame:
    """The documents without near copies: of each component, the one with the smallest id, all columns as they are."""
    dropped = near_duplicates(documents, size=size, threshold=threshold).where("NOT kept").select("doc_id")
    return documents.join(dropped, "doc_id", "left_anti")


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles as sorted 52-bit hashes, text after text, and how many each has.

    At most 4096 texts at once. Two different shingles of two texts of 10,000 words are taken for
    equal with a chance of about one in 50 million.
    """
    hashes, counts = words(texts)
    rows = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
    ends = np.repeat(np.cumsum(counts), counts)
    place = np.arange(len(hashes))
    run, whole = hashes, np.minimum(counts, size)
    padded = np.concatenate([hashes, np.zeros(size, dtype=np.uint64)])
    for i in range(1, size):
        inside = place + i < ends
        run = np.where(inside, mix(run) + padded[i : i + len(hashes)], run)
    keep = (place + size <= ends) | (np.repeat(counts < size, counts) & (place == np.repeat(np.cumsum(counts) - counts, counts)))
    tagged = mix(run + np.repeat(whole, counts).astype(np.uint64))
    keys = np.sort((rows[keep] << _U(52)) | (tagged[keep] >> _U(12)))
    if len(keys):
        keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])]
    return keys & _U((1 << 52) - 1), np.bincount((keys >> _U(52)).astype(np.int64), minlength=len(counts))


_SIGNED = "doc_id long, n_shingles long, set1 long, set2 long, labels array<long>, sketch binary"


def _signer(size: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "text"):
                sets, counts = shingle_sets(piece.column("text"), size)
                filled = np.flatnonzero(counts)
                starts = (np.cumsum(counts) - counts)[filled]
                lows = np.zeros((piece.num_rows, HASHES), dtype=np.uint32)
                sums = np.zeros((piece.num_rows, 2), dtype=np.uint64)
                if len(filled):
                    short = (sets >> _U(20)).astype(np.uint32)
                    for i, factor in enumerate(_FACTORS):
                        lows[filled, i] = np.minimum.reduceat(short * factor, starts)
                    sums[filled, 0] = np.add.reduceat(mix(sets), starts)
                    sums[filled, 1] = np.add.reduceat(mix(sets + _U(1 << 60)), starts)
                lows = (lows * np.uint32(0x9E3779B1)) ^ (lows >> np.uint32(15))  # low hashes are small numbers
                labels = (lows >> np.uint32(16)).astype(">u2").tobytes()
                labels = np.frombuffer(labels, dtype=">i8").astype(np.int64)
                bits = np.unpackbits((lows & np.uint32(3)).astype(np.uint8)[:, :, None], axis=2)[:, :, 6:]
                sketch = np.packbits(bits.reshape(piece.num_rows, 2 * HASHES), axis=1)
                per_row = 2 * TREES
                yield pa.RecordBatch.from_arrays(
                    [
                        piece.column("doc_id"),
                        pa.array(counts, pa.int64()),
                        pa.array(sums[:, 0].view(np.int64)),
                        pa.array(sums[:, 1].view(np.int64)),
                        pa.ListArray.from_arrays(np.arange(0, len(labels) + 1, per_row, dtype=np.int32), labels),
                        pa.array([x.tobytes() for x in sketch], pa.binary()),
                    ],
                    ["doc_id", "n_shingles", "set1", "set2", "labels", "sketch"],
                )

    return sign


def _neighbours(nodes: DataFrame, threshold: float) -> DataFrame:
    """Links `a`, `b` between nodes next to each other in a tree whose sketches allow for the threshold."""
    trees = nodes.select(
        "doc_id", "sketch", F.explode(F.transform(F.sequence(F.lit(0), F.lit(TREES - 1)), lambda t: F.struct(
            t.alias("tree"), F.element_at("labels", 2 * t + 1).alias("high"), F.element_at("labels", 2 * t + 2).alias("low")
        ))).alias("at"),
    ).select("doc_id", "sketch", "at.*")
    first_three = lambda label: F.shiftrightunsigned(label, 16)
    trees = trees.withColumn("region", first_three("high"))
    crowded = trees.groupBy("tree", "region").count().where(F.col("count") > DENSE_REGION).select("tree", "region")
    # A crowded region is cut by three more hashes. One choice of these would part too many similar nodes, so it
    # is cut and ordered in several ways, each by the second half of another tree's hashes.
    other = lambda way: (F.col("tree") + way) % TREES
    ways = F.transform(F.sequence(F.lit(0), F.lit(WAYS - 1)), lambda w: F.struct(
        (F.col("tree") + TREES * (w + 1)).alias("tree"),
        F.element_at("labels", 2 * other(w) + 2).alias("high"), F.element_at("labels", 2 * other(w) + 1).alias("low"),
    ))
    recut = (
        trees.join(crowded, ["tree", "region"], "left_semi")
        .join(nodes.select("doc_id", "labels"), "doc_id")
        .select("doc_id", "sketch", "region", F.explode(ways).alias("way"))
        .select("doc_id", "sketch", "way.*", F.xxhash64("region", first_three("way.high")).alias("region"))
    )
    ordered = (
        trees.join(crowded, ["tree", "region"], "left_anti")
        .unionByName(recut)
        .repartition("tree", "region")
        .sortWithinPartitions("tree", "region", "high", "low", "doc_id")
        .select("doc_id", "tree", "region", "sketch")
    )
    similar = threshold - 4.2 * (0.2 / 4.6)  # four standard errors of a sketch's estimate
    matches = int(HASHES * (0.25 + 0.75 * similar))

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            now = [np.asarray(batch.column(k)).astype(np.int64) for k in ("doc_id", "tree", "region")]
            now.append(np.frombuffer(b"".join(batch.column("sketch").to_pylist()), dtype=np.uint64).reshape(-1, HASHES // 32))
            if last is not None:
                now = [np.concatenate(x) for x in zip(last, now)]
            fresh = 0 if last is None else len(last[0])
            found = []
            for step in range(1, NEIGHBOURS + 1):
                first = max(0, fresh - step)
                a, b = slice(first, len(now[0]) - step), slice(first + step, None)
                apart = now[3][a] ^ now[3][b]
                apart = np.bitwise_count((apart | (apart >> _U(1))) & _U(0x5555555555555555)).sum(axis=1)
                near = (now[1][a] == now[1][b]) & (now[2][a] == now[2][b]) & (HASHES - apart >= matches)
                found.append((now[0][a][near], now[0][b][near]))
            last = [x[-NEIGHBOURS:] for x in now]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], ["a", "b"])

    return ordered.mapInArrow(pairs, "a long, b long")


def _settled(texts: DataFrame, signed: DataFrame, clusters: DataFrame, size: int, threshold: float) -> DataFrame:
    """Links that tie together what is linked within each cluster, from all pairs of full shingle sets."""
    sized = clusters.withColumnRenamed("node", "doc_id").join(signed.select("doc_id", "n_shingles"), "doc_id")
    blocks = sized.groupBy("component").agg(
        F.greatest(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES), F.ceil(F.count("doc_id") / BLOCK_DOCUMENTS)).alias("blocks")
    )
    members = sized.join(blocks, "component").select(
        "doc_id", "component", "blocks", F.pmod(F.xxhash64("doc_id"), "blocks").alias("block")
    )
    sets = texts.join(members, "doc_id").mapInArrow(_set_maker(size), "component long, blocks long, block long, doc_id long, shingles binary")
    tasks = F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1),
        lambda other: F.struct(F.least(other, "block").alias("one"), F.greatest(other, "block").alias("two")),
    )
    return (
        sets.select("component", F.explode(tasks).alias("task"), "doc_id", "shingles")
        .select("component", "task.*", "doc_id", "shingles")
        .repartition("component", "one", "two")
        .sortWithinPartitions("component", "one", "two", "doc_id")
        .mapInArrow(_settler(threshold), "a long, b long")
    )


def _set_maker(size: int):
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["component", "blocks", "block", "doc_id"]
        for batch in batches:
            for piece in slices(batch, "text"):
                sets, counts = shingle_sets(piece.column("text"), size)
                offsets = pa.py_buffer(np.concatenate([[0], np.cumsum(counts) * 8]).astype(np.int32))
                shingles = pa.Array.from_buffers(pa.binary(), len(counts), [None, offsets, pa.py_buffer(sets.tobytes())])
                yield pa.RecordBatch.from_arrays([*(piece.column(k) for k in names), shingles], [*names, "shingles"])

    return make


def _settler(threshold: float):
    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, ids, sets = None, [], []
        for batch in batches:
            keys = zip(*(batch.column(k).to_pylist() for k in ("component", "one", "two")))
            a, b = [], []
            for key, doc, found in zip(keys, batch.column("doc_id").to_pylist(), batch.column("shingles")):
                if key != task:
                    _add_links(ids, sets, threshold, a, b)
                    task, ids, sets = key, [], []
                ids.append(doc)
                sets.append(np.frombuffer(found.as_buffer(), dtype=np.uint64).copy())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])
        a, b = [], []
        _add_links(ids, sets, threshold, a, b)
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return settle


def _add_links(ids: list[int], sets: list[np.ndarray], threshold: float, a: list[int], b: list[int]) -> None:
    """Adds a link from each document to the smallest id that it is connected with."""
    if len(ids) < 2:
        return
    near = similar_sets(sets, threshold)
    groups = np.arange(len(ids))
    for i in range(len(ids)):
        if groups[i] == i:  # not reached from a smaller one
            reached, front = np.zeros(len(ids), dtype=bool), np.array([i])
            reached[i] = True
            while len(front):
                more = near[front].any(axis=0) & ~reached
                reached |= more
                front = np.flatnonzero(more)
            groups[reached] = i
    for i, root in enumerate(groups.tolist()):
        if root != i:
            a.append(ids[i])
            b.append(ids[root])


def similar_sets(sets: list[np.ndarray], threshold: float, columns: int = 4096) -> np.ndarray:
    """Which pairs of sets have a Jaccard similarity of `threshold` (in whole percent) or more, as a matrix."""
    sizes = np.array([len(x) for x in sets])
    rows = np.repeat(np.arange(len(sets)), sizes)
    _, shared, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    places = np.cumsum(counts > 1) - 1
    often = counts[shared] > 1
    rows, at = rows[often], places[shared[often]]
    order = np.argsort(at, kind="stable")
    rows, at = rows[order], at[order]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for start in range(0, int(at[-1]) + 1 if len(at) else 0, columns):
        i, j = np.searchsorted(at, [start, start + columns])
        some, inverse = np.unique(rows[i:j], return_inverse=True)
        held = np.zeros((len(some), min(columns, int(at[-1]) + 1 - start)), dtype=np.float32)
        held[inverse, at[i:j] - start] = 1
        common[np.ix_(some, some)] += held @ held.T
    common = common.astype(np.int64)
    return 100 * common >= round(100 * threshold) * (sizes[:, None] + sizes[None, :] - common)
