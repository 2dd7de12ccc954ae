"""Study sessions on campus, kept current as turnstile events arrive.

Uploads can be late, so a session may still change until nothing on time can reach it.
Per peer, what may change is kept second by second, and no longer than the allowed
delay; everything before is one row: the last event known for certain, and the session
that it belongs to.  State is therefore bounded by the delay, however busy a badge is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlytics.functions.columns import US_PER_SECOND, moment_us
from peerlytics.operators.sequence import carry, highest_before
from peerlytics.plans.incremental import KeyedStateTable
from peerlytics.schema import ENTRY, EXIT
from peerlytics.session import materialize
from peerlytics.streaming.runner import for_each_batch

DELAY, STAY_GAP, BREAK_GAP = dt.timedelta(hours=2), dt.timedelta(hours=6), dt.timedelta(minutes=45)

# A second with events: how many, the last one, and (for the first row kept) when its session began.
_SECOND = "second: long, events: long, last: struct<id: long, state: int>, begun: long"


def _tables(spark: SparkSession, root: str) -> tuple[KeyedStateTable, KeyedStateTable]:
    state = f"peer string, last_id long, high long, recent array<struct<{_SECOND}>>, begins array<long>"
    return (
        KeyedStateTable(spark, f"{root}/state", ["peer"], state),
        KeyedStateTable(spark, f"{root}/sessions", ["peer", "begin"], "peer string, begin long, end long, events long", live="events > 0"),
    )


def start_sessions(
    stream: DataFrame, root: str, checkpoint: str, delay: dt.timedelta = DELAY, stay_gap: dt.timedelta = STAY_GAP,
    break_gap: dt.timedelta = BREAK_GAP, available_now: bool = True,
):
    """Keep the sessions of a turnstile stream (each peer's rows in id order) current under ``root``.

    An event is late if it lies more than ``delay`` before the latest moment among the peer's earlier
    ids; late events are set aside and join no session.  By moment, then id, an event continues the
    session of the one before it if it follows an entry by less than ``stay_gap``, or an exit by less
    than ``break_gap``.  States other than entry and exit are ignored and repeated rows count once.
    A micro-batch that runs again changes nothing.
    """
    spark = stream.sparkSession
    state, sessions = _tables(spark, root)
    allowed, stay, pause = (int(gap.total_seconds()) for gap in (delay, stay_gap, break_gap))

    def handle(batch: DataFrame, batch_id: int) -> None:
        known = state.read()
        judged = materialize(_judged(batch, known.select("peer", "last_id", "high"), allowed))
        late = judged.where("late").select("id", "peer", "date", "time", "state", F.lit(batch_id).alias("batch_id"))
        late.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(f"{root}/late")
        seen = judged.groupBy("peer").agg(F.max("id").alias("last_id"), F.max("second").alias("high"))
        touched = materialize(
            seen.join(known.withColumnsRenamed({"last_id": "old_id", "high": "old_high"}), "peer", "left").select(
                "peer", "last_id", F.greatest("high", "old_high").alias("high"), "recent", "begins"
            )
        )
        seconds = materialize(_in_sessions(touched, judged.where("NOT late"), stay, pause))
        current = seconds.groupBy("peer", "begin").agg(F.max("second").alias("end"), F.sum("events").alias("events"))
        gone = touched.select("peer", F.explode("begins").alias("begin")).join(current, ["peer", "begin"], "left_anti")
        sessions.put(current.unionByName(gone.select("peer", "begin", F.col("begin").alias("end"), F.lit(0).cast("long").alias("events"))))
        state.put(_remembered(touched.select("peer", "last_id", "high"), seconds, allowed))

    return for_each_batch(stream, handle, checkpoint, mode="append", available_now=available_now)


def _judged(batch: DataFrame, known: DataFrame, allowed: int) -> DataFrame:
    """The batch's new events with their ``second`` (since 1970) and whether they are late."""
    events = batch.where(F.col("state").isin(ENTRY, EXIT) & F.col("peer").isNotNull()).distinct()
    second = F.floor(moment_us(F.col("date"), F.col("time")) / US_PER_SECOND)
    fresh = events.withColumn("second", second).join(known, "peer", "left").where("last_id IS NULL OR id > last_id")
    ranked = highest_before(fresh, ["peer"], "id", "second", "before")
    late = F.col("second") < F.greatest("before", "high") - allowed
    return ranked.withColumn("late", F.coalesce(late, F.lit(False))).drop("before", "last_id", "high")


def _in_sessions(touched: DataFrame, events: DataFrame, stay: int, pause: int) -> DataFrame:
    """(peer, second, events, last, begin): remembered and new seconds, each with the begin of its session."""
    remembered = touched.select("peer", F.inline("recent"))
    added = events.groupBy("peer", "second").agg(
        F.count(F.lit(1)).alias("events"), F.max(F.struct("id", "state")).alias("last")
    ).withColumn("begun", F.lit(None).cast("long"))
    seconds = remembered.unionByName(added).groupBy("peer", "second").agg(
        F.sum("events").alias("events"), F.max("last").alias("last"), F.min("begun").alias("begun")
    )
    follows = carry(seconds, ["peer"], "second", F.struct("second", "last.state"), "previous")
    gap = F.when(F.col("previous.state") == ENTRY, stay).otherwise(pause)
    opens = F.col("previous").isNull() | (F.col("second") - F.col("previous.second") >= gap)
    begin = F.when(opens, F.coalesce("begun", "second"))
    return carry(follows, ["peer"], "second", begin, "begin", inclusive=True).select("peer", "second", "events", "last", "begin")


def _remembered(peers: DataFrame, seconds: DataFrame, allowed: int) -> DataFrame:
    """Each peer's new state: the seconds that events on time can still reach, and one row for all before."""
    marked = seconds.join(peers.select("peer", (F.col("high") - allowed).alias("since")), "peer")
    row = lambda begun: F.struct("second", "events", "last", begun.alias("begun"))
    settled = (
        marked.where("second < since")
        .groupBy("peer", "begin")
        .agg(F.max(F.struct("second", "last")).alias("at"), F.sum("events").alias("events"))
        .groupBy("peer")
        .agg(F.max(F.struct("at.second", "events", "at.last", F.col("begin").alias("begun"))).alias("row"), F.max("begin").alias("begin"))
    )
    moving = marked.where("second >= since").select("peer", row(F.lit(None).cast("long")).alias("row"), "begin")
    kept = settled.select("peer", "row", "begin").unionByName(moving).groupBy("peer").agg(
        F.collect_list("row").alias("recent"), F.collect_set("begin").alias("begins")
    )
    return peers.join(kept, "peer", "left")


def campus_sessions(spark: SparkSession, root: str) -> DataFrame:
    """(peer, session_start, session_end, events) of every session so far."""
    found = _tables(spark, root)[1].read()
    epoch = F.lit(dt.datetime(1970, 1, 1)).cast("timestamp_ntz")
    moment = lambda second: epoch + F.make_dt_interval(secs=F.col(second))
    return found.select("peer", moment("begin").alias("session_start"), moment("end").alias("session_end"), "events")


def late_events(spark: SparkSession, root: str) -> DataFrame:
    """The events that came too late for their session, as they arrived."""
    return spark.read.schema("id long, peer string, date date, time string, state int").parquet(f"{root}/late").drop("batch_id")
