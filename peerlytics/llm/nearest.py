"""Nearest neighbours by cosine: learned binary codes in a multi-index hash, then the vectors themselves.

A rotation learned from a sample turns a vector into a 64-bit code in which near vectors differ in
few bits. A code is four substrings of 16 bits. Two codes within `radius` bits of each other have a
substring within a quarter of that, so probing the four indexes finds every such code. What is found
is ranked by the vectors. Queries and rows meet in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SAMPLE = 20_000
BITS, SUBSTRINGS = 64, 4
ROW_BLOCK, QUERY_BLOCK = 8192, 1024
WITHIN = 0.985


class Code(NamedTuple):
    """What turns vectors into codes, and how many bits true neighbours may differ in."""

    mean: np.ndarray
    rotation: np.ndarray
    radius: int

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """Four 16-bit substrings for each vector (of length 1)."""
        bits = np.packbits((vectors - self.mean) @ self.rotation > 0, axis=1)
        return bits.view(np.uint16)


def learned_code(sample: np.ndarray, k: int, seed: int = 3) -> Code:
    """Principal axes, rotated step by step to lie close to the corners of a cube.

    The radius holds 98.5 % of the sample's own `k` nearest pairs, judged on 500 of its rows.
    """
    rng = np.random.default_rng(seed)
    width = sample.shape[1]
    mean = sample.mean(axis=0)
    _, axes = np.linalg.eigh(np.cov((sample - mean).T).reshape(width, width))
    axes = np.tile(axes[:, ::-1], -(-BITS // width))[:, :BITS]
    flat = (sample - mean) @ axes
    rotation = np.linalg.qr(rng.normal(size=(BITS, BITS)))[0]
    for _ in range(30):
        u, _, v = np.linalg.svd(np.where(flat @ rotation > 0, 1.0, -1.0).T @ flat)
        rotation = (u @ v).T
    code = Code(mean, axes @ rotation, 0)
    some = np.arange(min(500, len(sample)))
    near = sample[some] @ sample.T
    near[some, some] = -2
    nearest = np.argsort(-near, axis=1)[:, : min(k, len(sample) - 1)]
    codes = code.of(sample)
    apart = np.bitwise_count(codes[some][:, None] ^ codes[nearest]).sum(axis=2)
    return code._replace(radius=int(np.quantile(apart, WITHIN)) + 1 if apart.size else BITS)


def nearest(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """For each query the `k` nearest other rows: `query_id`, `rank` from 1, `vec_id` and `score`.

    `vectors` has unique `vec_id` and arrays `embedding`; `is_query` picks the queries. The score is the
    cosine in double precision; equal scores go by the smaller id. A query with fewer than `k` others
    gets them all. Vectors that are null or zero, hold a null, NaN or infinite number, or aren't as
    long as most of the sample take no part. The code is learned from about 20,000 rows picked by
    hash; every row is indexed.
    """
    numbers = F.transform("embedding", lambda x: x.cast("double"))
    sound = ~F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists("v", lambda x: x != 0)
    rows = vectors.select("vec_id", is_query.alias("query"), numbers.alias("v")).where(sound)
    total, queries = rows.agg(F.count("vec_id"), F.count_if("query")).first()
    every = max(1, -(-total // SAMPLE))
    sample = rows.where(F.pmod(F.xxhash64("vec_id", F.lit("sample")), F.lit(every)) == 0)
    widths = {r["width"]: r["count"] for r in sample.groupBy(F.size("v").alias("width")).count().collect()}
    width = max(widths, key=lambda w: (widths[w], w), default=0)
    picked = sorted(sample.where(F.size("v") == width).select("vec_id", "v").collect())
    unit = _unit(np.array([r["v"] for r in picked], dtype=np.float64).reshape(len(picked), width))
    code = learned_code(unit, k) if len(unit) > 2 else Code(np.zeros(width), np.ones((width, BITS)), BITS)

    row_blocks, query_blocks = -(-total // ROW_BLOCK) or 1, -(-queries // QUERY_BLOCK) or 1
    dealt = lambda n: F.pmod(F.xxhash64("vec_id", F.lit("block")), F.lit(n)).cast("int")
    all_of = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    rows = rows.where(F.size("v") == width)
    table = rows.select(dealt(row_blocks).alias("rows"), all_of(query_blocks).alias("queries"), F.lit(False).alias("query"), "vec_id", "v")
    asked = rows.where("query").select(all_of(row_blocks).alias("rows"), dealt(query_blocks).alias("queries"), F.lit(True).alias("query"), "vec_id", "v")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, is_asked, values in _blocks(batches, width):
            if is_asked.any() and not is_asked.all():
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in _found(ids[~is_asked], values[~is_asked], ids[is_asked], values[is_asked], code, k)],
                    ["query_id", "vec_id", "score"],
                )

    found = (
        table.unionByName(asked).repartition("rows", "queries").sortWithinPartitions("rows", "queries")
        .mapInArrow(search, "query_id long, vec_id long, score double")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.maximum(np.abs(vectors).max(axis=1, keepdims=True, initial=0), 1e-300)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1e-300)


def _blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, whether they are queries, and vectors of each pair of blocks, from rows sorted by it."""
    held, now = [], None
    for batch in batches:
        keys = np.stack([np.asarray(batch.column(k)) for k in ("rows", "queries")], axis=1)
        cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(keys)]):
            if a == b:
                continue
            if held and tuple(keys[a]) != now:
                yield tuple(np.concatenate(x) for x in zip(*held))
                held = []
            now = tuple(keys[a])
            part = batch.slice(a, b - a)
            held.append((
                np.asarray(part.column("vec_id")), part.column("query").to_numpy(zero_copy_only=False),
                np.asarray(part.column("v").flatten()).reshape(-1, width),
            ))
    if held:
        yield tuple(np.concatenate(x) for x in zip(*held))


def within_radius(rows: np.ndarray, asked: np.ndarray, radius: int) -> np.ndarray:
    """Which rows' codes lie within `radius` bits of which queries' codes, by probing an index per substring."""
    found = np.zeros((len(asked), len(rows)), dtype=bool)
    for i in range(SUBSTRINGS):
        order = np.argsort(rows[:, i], kind="stable")
        values, starts = np.unique(rows[order, i], return_index=True)
        sizes = np.diff(np.append(starts, len(rows)))
        near = np.bitwise_count(asked[:, i][:, None] ^ values) <= radius // SUBSTRINGS
        found[:, order] |= np.repeat(near, sizes, axis=1)
    apart = np.bitwise_count(asked.view(np.uint64) ^ rows.view(np.uint64).T)
    return found & (apart <= radius)


def _found(ids, vectors, asked_ids, asked, code: Code, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    units, asked_units = _unit(vectors), _unit(asked)
    codes, asked_codes = code.of(units), code.of(asked_units)
    candidates = within_radius(codes, asked_codes, code.radius)
    other = asked_ids[:, None] != ids
    candidates &= other
    for i in np.flatnonzero(candidates.sum(axis=1) < k).tolist():  # widen until there are k
        apart = np.where(other[i], np.bitwise_count(asked_codes[i] ^ codes).sum(axis=1), BITS + 1)
        candidates[i] = other[i] & (apart <= np.partition(apart, min(k, len(ids)) - 1)[min(k, len(ids)) - 1])
    near = np.where(candidates, asked_units @ units.T, -2.0)
    place = max(near.shape[1] - k, 0)
    least = np.partition(near, place, axis=1)[:, place] - 1e-9
    a, b = np.nonzero(candidates & (near >= least[:, None]))
    scores = np.concatenate([np.zeros(0), *(
        (asked_units[a[i : i + 50_000]] * units[b[i : i + 50_000]]).sum(axis=1) for i in range(0, len(a), 50_000)
    )])
    order = np.lexsort((ids[b], -scores, a))
    a, b, scores = a[order], b[order], scores[order]
    rank = np.arange(len(a)) - np.searchsorted(a, a)
    best = rank < k
    return asked_ids[a[best]], ids[b[best]], scores[best]
