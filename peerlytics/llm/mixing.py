"""An order of documents in which every source keeps to its target weight from the first block on."""

from __future__ import annotations

import heapq
import json
import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlytics.llm.columns import free_name
from peerlytics.llm.numbering import numbered

BLOCK = 16
PERIOD = 1000
MOST_SOURCES = 10_000
PLACES = ("slot", "place")


def evened_weights(documents: DataFrame, power: float = 0.5) -> dict[str, int]:
    """Target weights by source (null counts as ''), in proportion to each source's number of rows to `power`.

    They are whole numbers, one at least, that sum to 1000, or to 8 for each source if that is more.
    The driver gets one count per source; more than 10,000 sources are an error.
    """
    counts = documents.groupBy(F.coalesce("source", F.lit("")).alias("source")).count().limit(MOST_SOURCES + 1).collect()
    if len(counts) > MOST_SOURCES:
        raise ValueError(f"more than {MOST_SOURCES} sources")
    period, total = max(PERIOD, 8 * len(counts)), sum(r["count"] ** power for r in counts)
    spare = period - len(counts)
    exact = {r["source"]: r["count"] ** power / total * spare for r in sorted(counts)}
    weights = {s: 1 + math.floor(x) for s, x in exact.items()}
    for s in sorted(exact, key=lambda s: (math.floor(exact[s]) - exact[s], s))[: period - sum(weights.values())]:
        weights[s] += 1
    return weights


def period_slots(weights: Mapping[str, int]) -> dict[str, list[int]]:
    """Which slots of a period belong to each source, by earliest deadline first among released blocks.

    A period has as many slots as the weights' sum. The k-th of a source's n blocks is released at
    slot floor(k * period / n) and due by ceil((k + 1) * period / n). One slot takes one block and
    the weights fill the period, so no deadline is missed: a source is always less than one block
    ahead of its weight or behind it.
    """
    period = sum(weights.values())
    released: dict[int, list[tuple[int, str]]] = {}
    for s, n in weights.items():
        for k in range(n):
            released.setdefault(k * period // n, []).append((-(-(k + 1) * period // n), s))
    slots: dict[str, list[int]] = {s: [] for s in weights}
    waiting: list[tuple[int, str]] = []
    for slot in range(period):
        for block in released.get(slot, []):
            heapq.heappush(waiting, block)
        slots[heapq.heappop(waiting)[1]].append(slot)
    return slots


def mixed(documents: DataFrame, weights: Mapping[str, int], block: int = BLOCK) -> DataFrame:
    """One row per document: `doc_id`, `source`, `block` (of its source), `slot` (of the mix), `place` and `balanced`.

    Documents of a source are dealt into blocks of `block` rows in hashed order, and blocks into
    slots by `period_slots`, period after period. Reading by `slot`, then `place`, mixes the sources
    to their weights. No document is left out or repeated: a source that runs out leaves its later
    slots empty, and `balanced` says whether a slot comes before the first such gap. A null source
    counts as ''. `weights` are whole numbers above 0 for every source (sources without documents do
    no harm) and at most a few thousand in sum; equal ids are numbered apart.
    """
    if not weights:
        return documents.select("doc_id", "source", *(F.lit(0).cast("long").alias(k) for k in ("block", "slot", "place")), F.lit(True).alias("balanced")).limit(0)
    period = sum(weights.values())
    plan = [
        {"source": s, "turn": k, "turns": len(slots), "start": slot}
        for s, slots in period_slots(weights).items()
        for k, slot in enumerate(slots)
    ]
    spark = documents.sparkSession
    turns = spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(plan)), "array<struct<source string, turn long, turns long, start long>>")))
    sizes = turns.where("turn = 0").select("source", "turns")
    slot = F.floor(F.col("block") / F.col("turns")) * period + F.col("start")
    sources = documents.select("doc_id", F.coalesce("source", F.lit("")).alias("source"))
    counts = sources.groupBy("source").agg(F.floor(F.count(F.lit(1)) / block).alias("block"))
    first_gap = (
        counts.join(sizes, "source").withColumn("turn", F.col("block") % F.col("turns"))
        .join(turns.drop("turns"), ["source", "turn"]).agg(F.min(slot).alias("gap"))
    )
    blocks = numbered(sources, "source", "doc_id", "row").select(
        "doc_id", "source", F.floor(F.col("row") / block).alias("block"), (F.col("row") % block).alias("place")
    )
    dealt = blocks.join(sizes, "source").withColumn("turn", F.col("block") % F.col("turns"))
    return (
        dealt.join(turns.drop("turns"), ["source", "turn"])
        .crossJoin(F.broadcast(first_gap))  # one row
        .select("doc_id", "source", "block", slot.alias("slot"), "place", (slot < F.col("gap")).alias("balanced"))
    )


def in_mixed_order(documents: DataFrame, weights: Mapping[str, int], block: int = BLOCK, places: bool = False) -> DataFrame:
    """All documents, sorted so that files written from the result hold the mix in their order.

    Reading such files again may give their rows in another order. With `places`, the columns `slot`
    and `place` come last, in place of columns of these names, and sorting by them brings the mix back.
    """
    names = [free_name(documents, k) for k in PLACES]
    order = mixed(documents, weights, block).select("doc_id", *(F.col(k).alias(name) for k, name in zip(PLACES, names)))
    ordered = documents.join(order, "doc_id").orderBy(*names)
    if not places:
        return ordered.select(*documents.columns)
    kept = [c for c in documents.columns if c.lower() not in PLACES]
    return ordered.select(*kept, *(F.col(name).alias(k) for k, name in zip(PLACES, names)))
