"""Quality scores for texts: random-indexing word vectors, pooled per document, and a small network.

1. Every token of the corpus adds the random index vectors of its neighbours to its own context
   vector. Tokens share 16,384 vectors by hash, so the table has one size for any corpus.
2. A document is the mean of its tokens' vectors.
3. A network of two layers learns from a bounded sample of labelled documents. A fifth of the
   sample is held back to find the temperature that makes the scores probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from peerlytics.llm.columns import free_name
from peerlytics.llm.words import mix, slices, span_hashes, text_bytes

VECTORS, WIDTH, WINDOW, ENTRIES = 1 << 14, 32, 2, 2
PART = 64
TRAINING_ROWS = 20_000
_U = np.uint64

_LETTER, _DIGIT, _OTHER, _SPACE = 1, 2, 3, 0
_KIND = np.full(256, _OTHER, dtype=np.uint8)
_KIND[[9, 10, 11, 12, 13, 32]] = _SPACE
_KIND[48:58] = _DIGIT
_KIND[65:91] = _KIND[97:123] = _KIND[128:] = _LETTER
_UPPER = np.zeros(256, dtype=np.int64)
_UPPER[65:91] = 1
#: The first vectors stand for what a word looks like: 8 for its capitals and length, 1 for a repeated word.
_LOOKS = 9


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The vector number of every token of the column's texts, in order, and how many each text has.

    Runs of letters, digits and other signs are tokens. A run of letters is followed by a token for
    its looks, and by another if it repeats the run of letters before it.
    """
    data, offsets = text_bytes(column)
    if not len(data):
        return np.zeros(0, dtype=np.int64), np.zeros(len(column), dtype=np.int64)
    kind = _KIND[data]
    change = np.concatenate([[True], kind[1:] != kind[:-1]])
    change[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(change)
    ends = np.append(starts[1:], len(data))
    kept = kind[starts] != _SPACE
    starts, ends = starts[kept], ends[kept]
    if not len(starts):
        return np.zeros(0, dtype=np.int64), np.zeros(len(column), dtype=np.int64)
    hashes = span_hashes(data, starts, ends)
    word = kind[starts] == _LETTER
    lengths = ends - starts
    capitals = np.concatenate([[0], np.cumsum(_UPPER[data])])
    capitals = capitals[ends] - capitals[starts]
    looks = 2 * np.where(capitals == 0, 0, np.where((capitals == 1) & (lengths > 1), 1, np.where(capitals * 2 > lengths, 2, 3))) + (lengths > 12)
    at = np.flatnonzero(word)
    repeats = np.zeros(len(starts), dtype=bool)
    repeats[at[1:]] = hashes[at[1:]] == hashes[at[:-1]]
    out = np.full((len(starts), 3), -1, dtype=np.int64)
    out[:, 0] = _LOOKS + (hashes % _U(VECTORS - _LOOKS)).astype(np.int64)
    out[word, 1] = looks[word]
    out[repeats, 2] = _LOOKS - 1
    counts = np.concatenate([[0], np.cumsum((out >= 0).sum(axis=1))])
    return out[out >= 0], np.diff(counts[np.searchsorted(starts, offsets)])


def _index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Each token's random index vector: the places of its entries and their signs."""
    draws = mix(np.arange(1, VECTORS * ENTRIES + 1, dtype=np.uint64)).reshape(VECTORS, ENTRIES)
    return (draws % _U(WIDTH)).astype(np.int64), np.where(draws >> _U(63), 1.0, -1.0)


_PLACES, _SIGNS = _index_vectors()


def word_vectors(documents: DataFrame) -> np.ndarray:
    """The context vectors of all tokens, of length 1, from every text; tokens never met have their index vector."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(VECTORS * WIDTH)
        for batch in batches:
            for piece in slices(batch, "text"):
                found, counts = tokens(piece.column("text"))
                text = np.repeat(np.arange(len(counts)), counts)
                for step in range(1, WINDOW + 1):
                    near = text[step:] == text[:-step]
                    a, b = found[:-step][near], found[step:][near]
                    for one, other in ((a, b), (b, a)):
                        for i in range(ENTRIES):
                            total += np.bincount(one * WIDTH + _PLACES[other, i], _SIGNS[other, i], VECTORS * WIDTH)
        parts = total.reshape(-1, PART * WIDTH)
        filled = np.flatnonzero(parts.any(axis=1))
        yield _parts_batch(filled, parts[filled])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, values in zip(batch.column("part").to_pylist(), batch.column("sums")):
                sums[part] = sums.get(part, 0) + np.frombuffer(values.as_buffer(), dtype=np.float64)
        yield _parts_batch(np.array(list(sums), dtype=np.int64), np.array(list(sums.values())))

    schema = "part long, sums binary"
    summed = documents.select("text").mapInArrow(gather, schema).repartition("part").mapInArrow(add, schema)
    vectors = np.zeros((VECTORS, WIDTH))
    for part, sums in summed.collect():  # 256 rows at most
        vectors[part * PART : (part + 1) * PART] = np.frombuffer(sums, dtype=np.float64).reshape(PART, WIDTH)
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    own = np.zeros_like(vectors)
    for i in range(ENTRIES):
        own[np.arange(VECTORS), _PLACES[:, i]] += _SIGNS[:, i]
    return (vectors / np.maximum(norms, 1.0) + own).astype(np.float32)


def _parts_batch(parts: np.ndarray, sums: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(parts, pa.int64()), pa.array([x.tobytes() for x in sums], pa.binary())], ["part", "sums"]
    )


def pooled(column: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """A row per text: the mean of its tokens' vectors, and the logarithm of their number."""
    found, counts = tokens(column)
    out = np.zeros((len(counts), WIDTH + 1), dtype=np.float64)
    filled = np.flatnonzero(counts)
    if len(filled):
        starts = (np.cumsum(counts) - counts)[filled]
        for i in range(WIDTH):
            out[filled, i] = np.add.reduceat(vectors[:, i][found].astype(np.float64), starts) / counts[filled]
    out[:, WIDTH] = np.log1p(counts) / 10
    return out


class Network(NamedTuple):
    """Two layers over standardised inputs, and the temperature that divides the result."""

    mean: np.ndarray
    scale: np.ndarray
    first: np.ndarray
    first_bias: np.ndarray
    second: np.ndarray
    second_bias: np.ndarray
    temperature: float

    def scores(self, inputs: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row."""
        hidden = np.maximum((inputs - self.mean) / self.scale @ self.first + self.first_bias, 0)
        return 1 / (1 + np.exp(-np.clip((hidden @ self.second + self.second_bias) / self.temperature, -30, 30)))


def trained(inputs: np.ndarray, labels: np.ndarray, hidden: int = 32, epochs: int = 40, seed: int = 1) -> Network:
    """A network for labels 0 and 1. With no rows or one label only, its scores are about that label's share."""
    rng = np.random.default_rng(seed)
    width = inputs.shape[1]
    held = np.arange(len(labels)) % 5 == 4
    x, y = inputs[~held], labels[~held].astype(np.float64)
    mean, scale = (x.mean(axis=0), x.std(axis=0) + 1e-6) if len(x) else (np.zeros(width), np.ones(width))
    share = (labels.sum() + 1) / (len(labels) + 2)
    weights = [rng.normal(0, (2 / width) ** 0.5, (width, hidden)), np.zeros(hidden), np.zeros(hidden), np.array([np.log(share / (1 - share))])]
    if len(np.unique(y)) < 2:
        return Network(mean, scale, *weights, 1.0)
    weights[2] = rng.normal(0, hidden**-0.5, hidden)
    x = (x - mean) / scale
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in weights]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(x))
        for rows in np.array_split(order, -(-len(x) // 256)):
            a = x[rows] @ weights[0] + weights[1]
            h = np.maximum(a, 0)
            error = (1 / (1 + np.exp(-np.clip(h @ weights[2] + weights[3], -30, 30))) - y[rows]) / len(rows)
            back = np.outer(error, weights[2]) * (a > 0)
            slopes = [x[rows].T @ back + 1e-5 * weights[0], back.sum(axis=0), h.T @ error + 1e-5 * weights[2], error.sum(keepdims=True)]
            step += 1
            for w, (m, v), g in zip(weights, moments, slopes):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= 0.005 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    network = Network(mean, scale, *weights, 1.0)
    if held.sum() < 20:
        return network
    y = labels[held]

    def loss(temperature: float) -> float:
        p = np.clip(network._replace(temperature=temperature).scores(inputs[held]), 1e-9, 1 - 1e-9)
        return -np.mean(np.where(y == 1, np.log(p), np.log(1 - p)))

    return network._replace(temperature=min(np.geomspace(0.25, 8, 61).tolist(), key=loss))


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's label is kept from the classifier, by the checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def with_scores(documents: DataFrame, labels: DataFrame, out: str, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """All columns of the documents and the quality of each text in `out`, from 0 to 1, higher for label 1.

    Only the text counts for a score; null and empty texts score alike. The network learns from about
    `training_rows` labelled documents that aren't held out, picked by hash; rows of `labels` with a null
    quality are left out. The vectors come from all texts. Without labels every score is 0.5.
    """
    vectors = word_vectors(documents)
    usable = labels.where(~held_out()).where("quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality"))
    every = max(1, -(-usable.count() // training_rows))
    sample = usable.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(every)) == 0)

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "text"):
                means = [x.tobytes() for x in pooled(piece.column("text"), vectors)]
                yield pa.RecordBatch.from_arrays([piece.column("doc_id"), piece.column("quality"), pa.array(means, pa.binary())], ["doc_id", "quality", "means"])

    picked = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("doc_id", "text", "quality")
    rows = sorted(picked.mapInArrow(pool, "doc_id long, quality int, means binary").collect())
    inputs = np.frombuffer(b"".join(r["means"] for r in rows), dtype=np.float64).reshape(-1, WIDTH + 1)
    network = trained(inputs, np.array([r["quality"] for r in rows], dtype=np.int64))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "text"):
                scores = pa.array(network.scores(pooled(piece.column("text"), vectors)))
                yield pa.RecordBatch.from_arrays([*piece.columns, scores], [*piece.schema.names, out])

    return documents.mapInArrow(score, StructType([*documents.schema.fields, StructField(out, DoubleType())]))


def quality_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: `doc_id`, `held_out`, the `score` of `with_scores` and `predicted` (1 from 0.5 on)."""
    scored = with_scores(documents.select("doc_id", "text"), labels, "score")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def keep_good(documents: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents that score `threshold` or more, all columns as they are."""
    score = free_name(documents, "score")
    return with_scores(documents, labels, score).where(F.col(score) >= threshold).drop(score)
