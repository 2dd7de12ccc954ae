"""Stream rules evaluated per micro-batch by the batch plans, with state in a keyed table.

The per-key state a rule needs between micro-batches is tiny (the last id
seen, the current event), so it lives in a :class:`KeyedStateTable`.  Each
micro-batch is judged by the same JVM-side plans as batch jobs, so a key with
a large share of a micro-batch is still spread over many tasks by the ordered
carry instead of landing in one Python call.

Exactly once, per micro-batch ``n``:

1. if the decisions of ``n`` are not written yet, judge the batch against the
   state table and write the decisions as partition ``batch_id=n`` (dynamic
   partition overwrite: a rerun replaces, never duplicates);
2. merge the state changes derived from the written decisions.  The merge is a
   latest-of per key, so applying it twice changes nothing.

A batch replayed after a stop therefore finds its decisions and only repeats
the idempotent merge; the state is never ahead of the written decisions.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlytics.functions.columns import is_label
from peerlytics.operators.latest import latest_by
from peerlytics.plans.guards import guard_event_sequence, guard_presence_sequence
from peerlytics.plans.incremental import KeyedStateTable
from peerlytics.plans.state import visits
from peerlytics.schema import ENTRY
from peerlytics.streaming.runner import for_each_batch

BATCH = "batch_id"


def _written(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    try:
        done = spark.read.parquet(path).where(F.col(BATCH) == F.lit(batch_id))
    except AnalysisException:
        return None
    return None if done.isEmpty() else done.drop(BATCH)


def _write(df: DataFrame, path: str, batch_id: int) -> None:
    (
        df.withColumn(BATCH, F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH)
        .parquet(path)
    )


class _KeyedRule:
    """One rule: how to judge a micro-batch against state and how state moves on."""

    key: str
    schema: str

    def judge(self, batch: DataFrame, state: DataFrame) -> DataFrame:
        raise NotImplementedError

    def advance(self, decided: DataFrame) -> DataFrame:
        raise NotImplementedError

    def combine(self, rows: DataFrame) -> DataFrame:
        raise NotImplementedError


class AlternationRule(_KeyedRule):
    """Start/verdict alternation per attempt; state is the last id seen and the current event."""

    key = "check_id"
    schema = "check_id bigint, last_id bigint, cur struct<time: timestamp_ntz, id: bigint, state: string>"

    def judge(self, batch: DataFrame, state: DataFrame) -> DataFrame:
        known = state.select("check_id", "last_id")
        fresh = (
            batch.select("id", "check_id", "state", "time")
            .distinct()
            .join(known, "check_id", "left")
            .where(F.col("last_id").isNull() | (F.col("id") > F.col("last_id")))
            .select(F.col("id").alias("seq"), "check_id", "state", "time")
        )
        stored = state.where(F.col("cur").isNotNull()).select(
            F.col("cur.id").alias("id"), "check_id", F.col("cur.state").alias("state"), F.col("cur.time").alias("time")
        )
        judged = guard_event_sequence(fresh, stored)
        return judged.select(F.col("seq").alias("id"), "check_id", "state", "accepted", "time")

    def advance(self, decided: DataFrame) -> DataFrame:
        current = F.max(F.when(F.col("accepted") & is_label(F.col("state")), F.struct("time", "id", "state")))
        return decided.groupBy("check_id").agg(F.max("id").alias("last_id"), current.alias("cur"))

    def combine(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy("check_id").agg(F.max("last_id").alias("last_id"), F.max("cur").alias("cur"))


class PresenceRule(_KeyedRule):
    """Turnstile alternation per peer; state is the last id seen and the last accepted state."""

    key = "peer"
    schema = "peer string, last_id bigint, prev struct<id: bigint, state: int>"

    def judge(self, batch: DataFrame, state: DataFrame) -> DataFrame:
        known = state.select("peer", "last_id")
        fresh = (
            batch.select("id", "peer", "state")
            .distinct()
            .join(known, "peer", "left")
            .where(F.col("last_id").isNull() | (F.col("id") > F.col("last_id")))
            .select(F.col("id").alias("seq"), "peer", "state")
        )
        stored = state.where(F.col("prev").isNotNull()).select(
            F.col("prev.id").alias("id"), "peer", F.col("prev.state").alias("state")
        )
        judged = guard_presence_sequence(fresh, stored)
        return judged.select(F.col("seq").alias("id"), "peer", "state", "accepted")

    def advance(self, decided: DataFrame) -> DataFrame:
        last_accepted = F.max(F.when(F.col("accepted"), F.struct("id", "state")))
        return decided.groupBy("peer").agg(F.max("id").alias("last_id"), last_accepted.alias("prev"))

    def combine(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy("peer").agg(F.max("last_id").alias("last_id"), F.max("prev").alias("prev"))


def start_keyed_rule(
    rule: _KeyedRule, stream: DataFrame, root: str, checkpoint: str, available_now: bool = True
):
    """Judge a stream with ``rule``; decisions go to ``<root>/decisions``, state to ``<root>/state``."""
    spark = stream.sparkSession
    table = KeyedStateTable(spark, f"{root}/state", [rule.key], rule.schema)
    decisions = f"{root}/decisions"

    def handle(batch: DataFrame, batch_id: int) -> None:
        decided = _written(spark, decisions, batch_id)
        if decided is None:
            touched = batch.select(rule.key).distinct()
            state = table.read().join(touched, rule.key, "left_semi")
            _write(rule.judge(batch, state), decisions, batch_id)
            decided = _written(spark, decisions, batch_id)
            if decided is None:
                return
        changes = rule.advance(decided)
        table.merge(
            lambda stored: rule.combine(stored.unionByName(changes)).select(*stored.columns),
            changes.select(rule.key),
        )

    return for_each_batch(stream, handle, checkpoint, mode="append", available_now=available_now)


def keyed_rule_decisions(spark: SparkSession, root: str) -> DataFrame:
    """Every decision written so far."""
    return spark.read.parquet(f"{root}/decisions").drop(BATCH)


def start_visits(stream: DataFrame, root: str, checkpoint: str, available_now: bool = True):
    """Pair entries with the peer's next exit as events arrive; records go to ``<root>/decisions``.

    A micro-batch's records are an 'entry' for each new entry, an 'exit' (entry id, entry day, exit id,
    duration) for each entry that it closes, old or new, and the last id 'seen' of each peer.  State is
    that last id per peer, and one row for each entry still waiting, however many a badge has.
    """
    spark = stream.sparkSession
    peers = KeyedStateTable(spark, f"{root}/state", ["peer"], "peer string, last_id bigint")
    waiting = KeyedStateTable(
        spark, f"{root}/waiting", ["peer", "id"], "peer string, id bigint, date date, time string, closed boolean", live="NOT closed"
    )
    decisions = f"{root}/decisions"

    def handle(batch: DataFrame, batch_id: int) -> None:
        decided = _written(spark, decisions, batch_id)
        if decided is None:
            _write(_visit_decisions(batch, peers.read(), waiting.read()), decisions, batch_id)
            decided = _written(spark, decisions, batch_id)
            if decided is None:
                return
        entries = decided.where("kind = 'entry'").select("peer", "id", "date", "time")
        exits = decided.where("kind = 'exit'").select("peer", "id")
        opened = entries.join(exits, ["peer", "id"], "left_anti").withColumn("closed", F.lit(False))
        closed = exits.join(entries, ["peer", "id"], "left_anti").withColumn("closed", F.lit(True))
        waiting.put(opened.unionByName(closed, allowMissingColumns=True))
        peers.put(decided.where("kind = 'seen'").select("peer", F.col("id").alias("last_id")))

    return for_each_batch(stream, handle, checkpoint, mode="append", available_now=available_now)


def _visit_decisions(batch: DataFrame, known: DataFrame, waiting: DataFrame) -> DataFrame:
    touched = batch.select("peer").distinct()
    fresh = (
        batch.select("id", "peer", "date", "time", "state")
        .distinct()
        .join(known, "peer", "left")
        .where(F.col("last_id").isNull() | (F.col("id") > F.col("last_id")))
        .select("id", "peer", "date", "time", "state", F.lit(True).alias("is_new"))
    )
    earlier = waiting.join(touched, "peer", "left_semi").select(
        "id", "peer", "date", "time", F.lit(ENTRY).alias("state"), F.lit(False).alias("is_new")
    )
    events = fresh.unionByName(earlier)
    paired = visits(events.drop("is_new")).join(events.select("id", "is_new"), "id")
    no_text, no_number = F.lit(None).cast("string"), F.lit(None).cast("bigint")
    entries = paired.where("is_new").select(
        F.lit("entry").alias("kind"), "id", "peer", "date", "time", no_number.alias("exit_id"), no_number.alias("duration_us")
    )
    exits = paired.where(F.col("exit_id").isNotNull()).select(
        F.lit("exit").alias("kind"), "id", "peer", "date", no_text.alias("time"), "exit_id", "duration_us"
    )
    seen = fresh.groupBy("peer").agg(F.max("id").alias("id")).select(
        F.lit("seen").alias("kind"), "id", "peer", F.lit(None).cast("date").alias("date"), no_text.alias("time"),
        no_number.alias("exit_id"), no_number.alias("duration_us"),
    )
    return entries.unionByName(exits).unionByName(seen)


def visit_records(spark: SparkSession, root: str) -> DataFrame:
    """Entry and exit records written so far (bookkeeping rows left out)."""
    return keyed_rule_decisions(spark, root).where(F.col("kind") != "seen")
