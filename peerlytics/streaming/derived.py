"""Streaming derived state: ledger rows, balances, review status, completion, visit records and ingest.

Aggregations run in update mode and each micro-batch's changed rows are put into a
keyed state table, so a dashboard reads a current table without the job rewriting
everything per batch.  Appends go through the Parquet file sink.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlytics.functions.columns import DAY_US, is_label
from peerlytics.plans.incremental import KeyedStateTable
from peerlytics.plans.state import completion_flag, reached_success
from peerlytics.plans.writes import apply_review_commands
from peerlytics.schema import START
from peerlytics.sources.store import AppendLog
from peerlytics.streaming.runner import for_each_batch


# --- ledger -------------------------------------------------------------------------

def transfers(p2p_stream: DataFrame, checks: DataFrame) -> DataFrame:
    """Ledger rows (p2p_id, checking_peer, checked_peer, points_amount) as review Starts arrive.

    Copies of an event share its id and are dropped by the stream's
    de-duplication state; attempts come from a static table.
    """
    starts = (
        p2p_stream.where((F.col("state") == F.lit(START)) & F.col("checking_peer").isNotNull())
        .dropDuplicates(["id"])
        .select(F.col("id").alias("p2p_id"), "check_id", "checking_peer")
    )
    attempts = checks.where(F.col("peer").isNotNull()).select(
        F.col("id").alias("check_id"), F.col("peer").alias("checked_peer")
    ).distinct()
    return starts.join(attempts, "check_id").select(
        "p2p_id", "checking_peer", "checked_peer", F.lit(1).alias("points_amount")
    )


def balance_table(spark: SparkSession, path: str) -> KeyedStateTable:
    return KeyedStateTable(spark, path, ["peer"], "peer string, points_change int")


def start_peer_balances(ledger_stream: DataFrame, table: KeyedStateTable, checkpoint: str):
    """Keep per-peer net points current; each micro-batch merges the peers it changed."""
    kept = ledger_stream.dropDuplicates(["id"]).where(F.col("points_amount").isNotNull())
    earned = F.struct(F.col("checking_peer").alias("peer"), F.col("points_amount").alias("amount"))
    paid = F.struct(F.col("checked_peer").alias("peer"), (-F.col("points_amount")).alias("amount"))
    balances = (
        kept.select(F.inline(F.array(earned, paid)))
        .groupBy("peer")
        .agg(F.sum("amount").cast("int").alias("points_change"))
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.put(batch.select("peer", "points_change"))

    return for_each_batch(balances, merge, checkpoint)


# --- review status and completion ------------------------------------------------------

def status_table(spark: SparkSession, path: str) -> KeyedStateTable:
    return KeyedStateTable(
        spark, path, ["check_id"], "check_id bigint, review_state string, grader_state string"
    )


def start_review_status(p2p_stream: DataFrame, table: KeyedStateTable, checkpoint: str):
    """Keep each attempt's latest valid review state current (greatest time, then id)."""
    latest = (
        p2p_stream.where(is_label(F.col("state")))
        .groupBy("check_id")
        .agg(F.max(F.struct("time", "id", "state")).alias("latest"))
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        changed = batch.select("check_id", F.col("latest.state").alias("review_state"), F.lit(None).cast("string").alias("grader_state"))
        table.put(changed)

    return for_each_batch(latest, merge, checkpoint)


def start_check_completion(
    p2p_stream: DataFrame, verter_stream: DataFrame, table: KeyedStateTable, checkpoint: str
):
    """Keep each attempt's latest review and grader states current from two interleaved logs.

    Both logs feed one aggregation keyed by attempt, so events of either log
    may arrive before or after the other's.
    """
    review = p2p_stream.select("check_id", "time", "id", "state", F.lit(True).alias("is_review"))
    grader = verter_stream.select("check_id", "time", "id", "state", F.lit(False).alias("is_review"))
    event = F.struct("time", "id", "state")
    latest = (
        review.unionByName(grader)
        .where(is_label(F.col("state")))
        .groupBy("check_id")
        .agg(
            F.max(F.when(F.col("is_review"), event)).alias("review"),
            F.max(F.when(~F.col("is_review"), event)).alias("grader"),
        )
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        changed = batch.select(
            "check_id", F.col("review.state").alias("review_state"), F.col("grader.state").alias("grader_state")
        )
        table.put(changed)

    return for_each_batch(latest, merge, checkpoint)


def completion_of(checks: DataFrame, table: KeyedStateTable) -> DataFrame:
    """(check_id, completed) for every attempt, from the maintained states."""
    ids = checks.select(F.col("id").alias("check_id")).distinct()
    states = table.read()
    return ids.join(states, "check_id", "left").select(
        "check_id", completion_flag(F.col("review_state"), F.col("grader_state")).alias("completed")
    )


def attempt_table(spark: SparkSession, path: str) -> KeyedStateTable:
    return KeyedStateTable(
        spark, path, ["check_id"],
        "check_id bigint, review_state string, grader_state string, check_date date, xp_amount int",
    )


def start_attempt_status(
    p2p_stream: DataFrame, verter_stream: DataFrame, xp_stream: DataFrame, table: KeyedStateTable, checkpoint: str
):
    """Keep what reviews, grades and XP say about each attempt current, whichever log runs ahead.

    All three logs feed one aggregation keyed by attempt.  Each figure is a greatest or
    smallest value, so late rows find their place and copies change nothing.
    """
    event = F.when(is_label(F.col("state")), F.struct("time", "id", "state"))
    award = F.when(F.col("xp_amount").isNotNull(), F.struct("id", "xp_amount"))
    facts = (
        p2p_stream.select("check_id", event.alias("review"))
        .unionByName(verter_stream.select("check_id", event.alias("grader")), allowMissingColumns=True)
        .unionByName(xp_stream.select("check_id", award.alias("award")), allowMissingColumns=True)
        .groupBy("check_id")
        .agg(
            F.max("review").alias("review"),
            F.min("review.time").alias("first_review"),
            F.max("grader").alias("grader"),
            F.max("award").alias("award"),
        )
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        changed = batch.select(
            "check_id",
            F.col("review.state").alias("review_state"),
            F.col("grader.state").alias("grader_state"),
            F.to_date("first_review").alias("check_date"),
            "award.xp_amount",
        )
        table.put(changed)

    return for_each_batch(facts, merge, checkpoint)


def attempt_status_of(checks: DataFrame, tasks: DataFrame, table: KeyedStateTable) -> DataFrame:
    """The dashboard row of every attempt, those without any event included, from the maintained table."""
    attempts = checks.select(F.col("id").alias("check_id"), "peer", "task", "date").distinct()
    maxima = tasks.select(F.col("title").alias("task"), "max_xp")
    return attempts.join(table.read(), "check_id", "left").join(maxima, "task", "left").select(
        "check_id",
        "peer",
        "task",
        "date",
        "review_state",
        "grader_state",
        completion_flag(F.col("review_state"), F.col("grader_state")).alias("completed"),
        "check_date",
        reached_success(F.col("xp_amount"), F.col("max_xp")).alias("check_success"),
    )


# --- visits and long stays ---------------------------------------------------------------

def visits_from_records(records: DataFrame) -> DataFrame:
    """Visits (id, peer, date, time, exit_id, duration_us): entries with their exit, NULL while open."""
    entries = records.where(F.col("kind") == "entry").select("id", "peer", "date", "time")
    exits = records.where(F.col("kind") == "exit").select("id", "exit_id", "duration_us")
    return entries.join(exits, "id", "left")


def long_stays_from_records(records: DataFrame) -> DataFrame:
    """(day, peer, id) of closed stays longer than 24 hours, from entry and exit records."""
    closed = records.where((F.col("kind") == "exit") & (F.col("duration_us") > F.lit(DAY_US)))
    return closed.select(F.col("date").alias("day"), "peer", "id")


# --- review commands ---------------------------------------------------------------------

def start_ingest(commands_stream: DataFrame, log: AppendLog, as_of: dt.date, checkpoint: str):
    """Register review commands per micro-batch into the append log.

    The batch id names the appended batch, so a micro-batch replayed after a
    stop overwrites its own rows instead of appending them twice.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        apply_review_commands(log, batch, as_of, f"stream-{batch_id}")

    return for_each_batch(commands_stream, apply, checkpoint, mode="append")


def ingest_decisions(log: AppendLog) -> DataFrame:
    """Per-command decisions of every ingested micro-batch."""
    return log.spark.read.parquet(f"{log.root}/_results/review_decisions").drop("batch_id")
