"""Whitening of embeddings: uncorrelated components of unit variance, largest variance first.

The fit sees each distinct vector once. Tasks centre their rows and reduce them, block by block, to a
small triangular matrix by QR; these are reduced the same way until one is left. It has the singular
values and directions of all centred rows, so no covariance is ever formed and no accuracy lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlytics.llm.singular import leading_directions
from peerlytics.session import materialize

STEPS = 256
MERGED = 32
BLOCK_CELLS = 4_000_000


def whitened(embeddings: DataFrame, components: int = 4) -> DataFrame:
    """One row per vector and component (numbered from 1), for all vectors whose entries are all finite.

    Entries are rounded down to multiples of 1/256 and counted in these steps. `whitened` is the
    centred vector along the component in units of its standard deviation, `explained` the
    component's share of the total variance. `n` distinct vectors were fitted; `deviation` is the
    vector's exact squared distance from their mean, times n squared. `identity_error` is measured on
    the fitted vectors: how far the covariance of `whitened` is from the identity.

    Vectors that are null or hold null, infinite or NaN entries have no rows. Shorter vectors are
    filled up with zeros. Components without variance are left out, so equal vectors, a single one or
    an empty table give no rows. Repeated rows are all returned. Of other columns none is looked at.
    """
    entry = F.col("entry")
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * STEPS).cast("long"))
    rows = embeddings.where(F.col("embedding").isNotNull() & finite).select("vec_id", steps.alias("x"))
    fitted = materialize(rows.select("x").distinct())
    width = fitted.agg(F.max(F.size("x"))).first()[0] or 0
    counts = fitted.select(F.posexplode("x").alias("place", "entry")).groupBy("place").agg(F.sum(entry.cast("decimal(38,0)")))
    sums = [0] * width
    for place, total in counts.collect():
        sums[place] = int(total)
    n = fitted.count()
    triangle = _triangle(fitted, sums, n, width)
    variances, directions = leading_directions(triangle / np.sqrt(max(n, 1)), components)
    explained = variances / (np.square(triangle).sum() / max(n, 1)) if len(variances) else variances
    scaled = directions / np.sqrt(variances)
    error = _identity_error(fitted, sums, n, scaled)
    return rows.mapInArrow(
        _projector(sums, n, scaled, explained, error),
        "vec_id long, component int, n long, deviation string, whitened double, explained double, identity_error double",
    ).withColumn("deviation", F.col("deviation").cast("decimal(38,0)"))


def _blocks(batch: pa.RecordBatch, width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """The batch in pieces of bounded size, each with its vectors as a matrix of whole numbers."""
    step = max(1, BLOCK_CELLS // max(width, 1))
    for start in range(0, batch.num_rows, step):
        piece = batch.slice(start, step)
        x = piece.column("x")
        lengths = np.asarray(x.value_lengths()).astype(np.int64)
        matrix = np.zeros((len(x), width), dtype=np.int64)
        matrix[np.arange(width) < lengths[:, None]] = np.asarray(x.flatten())
        yield piece, matrix


def _centred(x: np.ndarray, sums: list[int], n: int) -> np.ndarray:
    return x - np.array([s / n for s in sums])


def _triangle(fitted: DataFrame, sums: list[int], n: int, width: int) -> np.ndarray:
    """The triangular factor of all fitted vectors, less their mean."""
    if not n or not width:
        return np.zeros((width, width))

    def reduced(blocks: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        triangle = np.zeros((width, width))
        for block in blocks:
            triangle = np.linalg.qr(np.vstack([triangle, block]), mode="r")
        yield pa.RecordBatch.from_arrays([pa.array([triangle.tobytes()], pa.binary())], ["triangle"])

    def of_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return reduced(_centred(x, sums, n) for batch in batches for _, x in _blocks(batch, width))

    def of_triangles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return reduced(np.frombuffer(t.as_buffer()).reshape(width, width) for batch in batches for t in batch.column("triangle"))

    parts = materialize(fitted.mapInArrow(of_rows, "triangle binary"))
    while (left := parts.count()) > 1:
        parts = materialize(parts.repartition(-(-left // MERGED)).mapInArrow(of_triangles, "triangle binary"))
    return np.frombuffer(parts.first()[0]).reshape(width, width)


def _identity_error(fitted: DataFrame, sums: list[int], n: int, scaled: np.ndarray) -> float:
    """The largest entry of the whitened vectors' covariance less the identity."""
    width, components = scaled.shape
    if not components:
        return 0.0

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((components + 1, components))
        for batch in batches:
            for _, x in _blocks(batch, width):
                y = _centred(x, sums, n) @ scaled
                total += np.vstack([y.T @ y, y.sum(axis=0)])
        yield pa.RecordBatch.from_arrays([pa.array(range(total.size)), pa.array(total.ravel())], ["cell", "value"])

    total = np.zeros((components + 1, components))
    for cell, value in fitted.mapInArrow(products, "cell long, value double").groupBy("cell").agg(F.sum("value")).collect():
        total.flat[cell] = value / n
    return float(np.abs(total[:-1] - np.outer(total[-1], total[-1]) - np.eye(components)).max())


def _projector(sums: list[int], n: int, scaled: np.ndarray, explained: np.ndarray, error: float):
    width, components = scaled.shape

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches if components else ():
            for piece, x in _blocks(batch, width):
                largest = n * max(abs(int(x.max())), abs(int(x.min()))) + max(map(abs, sums))
                exact = np.int64 if width * largest**2 < 2**63 else object
                apart = n * x.astype(exact) - np.array(sums, dtype=exact)
                distances = [str(d) for d in (apart * apart).sum(axis=1)]
                rows = len(x)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.repeat(np.asarray(piece.column("vec_id")), components)),
                        pa.array(np.tile(np.arange(1, components + 1, dtype=np.int32), rows)),
                        pa.array(np.full(rows * components, n)),
                        pa.array(np.repeat(np.array(distances, dtype=object), components), pa.string()),
                        pa.array((_centred(x, sums, n) @ scaled).ravel()),
                        pa.array(np.tile(explained, rows)),
                        pa.array(np.full(rows * components, error)),
                    ],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
                )

    return project
