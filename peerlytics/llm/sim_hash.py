"""Groups of near-duplicate documents: SimHash fingerprints that differ in few bits.

A fingerprint has 64 bits. To find all pairs that differ in at most `distance` of them:

1. Bits that tend to be equal together are moved next to each other, and the bits are cut into parts.
   Part i gets a threshold t_i of its own, such that the sum of all t_i + 1 exceeds `distance`. Two
   fingerprints within `distance` then differ in at most t_i bits in some part i.
2. Dynamic programming picks the cuts and thresholds with the lowest expected cost. It counts the rows
   to shuffle and the pairs to compare, from value counts of all fingerprints. More fingerprints lead
   to wider parts; the result is the same for every choice.
3. Each fingerprint probes all values within t_i of its own in part i, as an equi-join. Whole
   fingerprints decide each pair there.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate, combinations
from math import comb
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlytics.llm.words import slices
from peerlytics.operators.components import components
from peerlytics.session import materialize

SEED = 42
BITS, CELL = 64, 4
CHUNK = 1 << 20
ROW_COST, PAIR_COST = 50.0, 1.0
_GAP = re.compile(rb"\s")


class Part(NamedTuple):
    """Bits `start` to `end` (of the reordered fingerprint, from the highest) and how many may differ."""

    start: int
    end: int
    threshold: int

    def mask(self) -> int:
        return (1 << (BITS - self.start)) - (1 << (BITS - self.end))

    def flips(self) -> list[int]:
        bits = [1 << (BITS - 1 - i) for i in range(self.start, self.end)]
        return [sum(chosen) for n in range(self.threshold + 1) for chosen in combinations(bits, n)]


def similar_fingerprints(documents: DataFrame, size: int = 5, distance: int = 4) -> DataFrame:
    """One row per document: `doc_id`, `fingerprint` (16 hex digits) and `component_id`.

    Words are runs of anything but white space, with A-Z in lower case. Each run of `size` words
    (repeats included; all words if there are fewer) is hashed by XXH64, and a fingerprint's bit is set
    if it is set in over half the hashes. Documents link where `distance` bits or fewer differ, and
    `component_id` is the smallest id reachable over links. A text that is null, empty or without words
    has fingerprint 0 and links like any other. Documents with equal fingerprints meet as one row. Ids
    are unique and never null; other columns aren't looked at; texts may have any length. Without
    documents the result is empty.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    marked = materialize(texts.mapInArrow(_marker(size), "doc_id long, fingerprint long"))
    nodes = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    merged = components(_links(nodes, distance)).withColumnsRenamed({"node": "linked", "component": "smallest"})
    named = nodes.join(merged, F.col("node") == F.col("linked"), "left").select(
        "fingerprint", F.coalesce("smallest", "node").alias("component_id")
    )
    return marked.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def run_hashes(text: bytes, size: int) -> Iterator[list[int]]:
    """Hashes of all runs of `size` words, a megabyte of text at a time."""
    kept, position, some = [], 0, False
    while position < len(text):
        gap = _GAP.search(text, position + CHUNK)
        end = gap.start() if gap else len(text)
        words = kept + text[position:end].lower().split()
        position = end
        if len(words) >= size:
            ends = list(accumulate(len(w) + 1 for w in words))
            joined = b" ".join(words)
            yield [xxhash.xxh64_intdigest(joined[a : b - 1], SEED) for a, b in zip([0, *ends], ends[size - 1 :])]
            some = True
        kept = words[len(words) - size + 1 :] if len(words) >= size else words
    if kept and not some:
        yield [xxhash.xxh64_intdigest(b" ".join(kept), SEED)]


def text_fingerprints(texts: list[bytes], size: int) -> np.ndarray:
    """Each text's fingerprint: the majority of its runs' hashes, bit by bit."""
    majority = np.zeros((len(texts), BITS), dtype=np.int64)  # hashes with the bit less hashes without it
    rows, hashes = [], []

    def count() -> None:
        if rows:
            firsts = np.concatenate([[0], np.cumsum([len(h) for h in hashes])[:-1]])
            bits = _bits(np.array([x for h in hashes for x in h], dtype=np.uint64))
            np.add.at(majority, rows, 2 * np.add.reduceat(bits, firsts, axis=0, dtype=np.int64) - np.array([[len(h)] for h in hashes]))
        rows.clear()
        hashes.clear()

    waiting = 0
    for row, text in enumerate(texts):
        for found in run_hashes(text, size):
            rows.append(row)
            hashes.append(found)
            waiting += len(found)
            if waiting > 50_000:
                count()
                waiting = 0
    count()
    return _packed(majority > 0)


def _packed(bits: np.ndarray) -> np.ndarray:
    """Values from rows of 64 bits."""
    return np.frombuffer(np.packbits(bits, axis=1).tobytes(), dtype=">u8").astype(np.uint64)


def _bits(values: np.ndarray) -> np.ndarray:
    """The 64 bits of each value, the highest first."""
    return np.unpackbits(values.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)


def _marker(size: int):
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "text"):
                found = text_fingerprints([t.as_buffer().to_pybytes() for t in piece.column("text")], size)
                yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return mark


def _links(nodes: DataFrame, distance: int) -> DataFrame:
    """`a`, `b` for all pairs of nodes whose fingerprints differ in at most `distance` bits."""
    order = correlated_order(*_together(nodes))

    def reorder(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = _bits(np.asarray(batch.column("fingerprint")).view(np.uint64))[:, order]
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(_packed(bits).view(np.int64))], ["node", "bits"])

    moved = materialize(nodes.mapInArrow(reorder, "node long, bits long"))
    parts = allocate(_value_counts(moved), distance)
    homes = [(i, _signed(part.mask()), 0) for i, part in enumerate(parts)]
    probes = [(i, _signed(part.mask()), _signed(flip)) for i, part in enumerate(parts) for flip in part.flips()]
    near = F.bit_count(F.col("one").bitwiseXOR(F.col("other"))) <= distance
    return (
        _placed(moved, probes, "a", "one")
        .join(_placed(moved, homes, "b", "other"), ["part", "value"])
        .where((F.col("a") < F.col("b")) & near)
        .select("a", "b")
    )


def _placed(moved: DataFrame, places: list[tuple[int, int, int]], node: str, bits: str) -> DataFrame:
    """Each fingerprint at every place: a part, its bits there, some of them flipped."""
    part, mask, flip = (F.lit(list(column)).cast("array<long>") for column in zip(*places))
    at = F.explode(F.arrays_zip(part.alias("part"), mask.alias("mask"), flip.alias("flip"))).alias("at")
    return moved.select(F.col("node").alias(node), F.col("bits").alias(bits), at).select(
        node, bits, F.col("at.part").alias("part"),
        F.col(bits).bitwiseAND(F.col("at.mask")).bitwiseXOR(F.col("at.flip")).alias("value"),
    )


def _signed(bits: int) -> int:
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def _together(nodes: DataFrame) -> tuple[np.ndarray, int]:
    """How many fingerprints have both bits set, for each pair of bits, and how many there are."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, rows = np.zeros((BITS, BITS), dtype=np.int64), 0
        for batch in batches:
            bits = _bits(np.asarray(batch.column("fingerprint")).view(np.uint64)).astype(np.float32)
            both += (bits.T @ bits).astype(np.int64)
            rows += len(bits)
        yield pa.RecordBatch.from_arrays([pa.array(range(BITS * BITS + 1)), pa.array([*both.ravel().tolist(), rows])], ["cell", "n"])

    sums = np.zeros(BITS * BITS + 1, dtype=np.int64)
    for cell, n in nodes.mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n")).collect():
        sums[cell] = n
    return sums[:-1].reshape(BITS, BITS), int(sums[-1])


def correlated_order(both: np.ndarray, rows: int) -> list[int]:
    """All bits in an order that keeps correlated ones together: next comes the bit closest to the last cell's bits."""
    share = both / max(rows, 1)
    means = np.diag(share)
    spread = np.sqrt(np.maximum(means * (1 - means), 1e-12))
    close = np.abs(share - np.outer(means, means)) / np.outer(spread, spread)
    np.fill_diagonal(close, 0)
    order = [int(close.max(axis=1).argmax())]
    while len(order) < BITS:
        affinity = close[order[-CELL:]].sum(axis=0)
        affinity[order] = -1
        order.append(int(affinity.argmax()))
    return order


def _value_counts(moved: DataFrame) -> np.ndarray:
    """How often each value occurs in each cell of four bits."""
    cells = F.transform(F.sequence(F.lit(0), F.lit(BITS // CELL - 1)), lambda i: F.struct(
        i.alias("cell"), F.call_function("shiftrightunsigned", F.col("bits"), BITS - CELL - CELL * i).bitwiseAND(F.lit(2**CELL - 1)).alias("value")
    ))
    counts = np.zeros((BITS // CELL, 2**CELL))
    for cell, value, n in moved.select(F.explode(cells).alias("at")).groupBy("at.cell", "at.value").count().collect():
        counts[cell, value] = n
    return counts


def allocate(counts: np.ndarray, distance: int) -> list[Part]:
    """The parts and thresholds with the lowest expected cost whose thresholds plus one add up to over `distance`.

    How far two fingerprints are apart in a range of cells is estimated as if cells were independent.
    Bits may be left out of all parts.
    """
    rows = max(counts[0].sum(), 1)
    values = np.arange(2**CELL)
    apart = np.bitwise_count(values[:, None] ^ values[None, :])
    cells = [np.bincount(apart.ravel(), np.outer(c, c).ravel() / rows**2, CELL + 1) for c in counts]
    best = {(0, 0): (0.0, [])}  # by cells used and budget spent
    for start in range(len(cells)):
        for spent in range(distance + 1):
            if (start, spent) not in best:
                continue
            cost, parts = best[start, spent]
            _improve(best, (start + 1, spent), cost, parts)
            chance = np.ones(1)
            for end in range(start + 1, len(cells) + 1):
                chance = np.convolve(chance, cells[end - 1])
                for threshold in range(distance + 1 - spent):
                    probes = sum(comb(CELL * (end - start), n) for n in range(threshold + 1))
                    added = rows * (probes + 1) * ROW_COST + rows * rows * chance[: threshold + 1].sum() * PAIR_COST
                    _improve(best, (end, spent + threshold + 1), cost + added, [*parts, Part(CELL * start, CELL * end, threshold)])
        if (start, distance + 1) in best:
            _improve(best, (start + 1, distance + 1), *best[start, distance + 1])
    return best[len(cells), distance + 1][1]


def _improve(best: dict, state: tuple[int, int], cost: float, parts: list[Part]) -> None:
    if state not in best or cost < best[state][0]:
        best[state] = cost, parts
