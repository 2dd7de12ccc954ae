"""Insert rules as batch validators.

Each guard takes the stored tables and a batch of candidates carrying a unique
arrival order ``seq`` and returns every candidate with ``accepted`` and a
``reason`` (NULL when accepted).  A rejected candidate is reported, never
silently dropped, and never fails the batch.  The audits replay the stored
tables through the same rules to find rows loaded without them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerlytics.functions.columns import is_label
from peerlytics.operators.latest import latest_by
from peerlytics.operators.sequence import ORDER_BUCKET_WIDTH, carry
from peerlytics.plans.state import task_completion
from peerlytics.schema import START
from peerlytics.session import materialize

INVALID_STATE = "state is not one of Start, Success, Failure"


def _decision(accepted: Column, reason: Column) -> list[Column]:
    return [accepted.alias("accepted"), F.when(~accepted, reason).alias("reason")]


# --- prerequisite rule -------------------------------------------------------

def guard_prerequisite(
    candidates: DataFrame, stored_checks: DataFrame, tasks: DataFrame, p2p: DataFrame, verter: DataFrame
) -> DataFrame:
    """Judge new attempts (seq, peer, task, ...) against one snapshot of completions.

    Accepted when the task has no prerequisite (or is unknown: references are
    the orphan audit's business) or the peer's latest attempt at the direct
    prerequisite is complete.  Dates are not compared; candidates do not see
    each other.  Output (seq, peer, task, accepted, reason).
    """
    history = task_completion(stored_checks, p2p, verter).select(
        "peer", F.col("task").alias("parent_task"), "completed"
    )
    parents = tasks.select(F.col("title").alias("task"), "parent_task")
    judged = candidates.join(parents, "task", "left").join(history, ["peer", "parent_task"], "left")
    ok = F.col("parent_task").isNull() | F.coalesce(F.col("completed"), F.lit(False))
    reason = F.concat(F.lit("prerequisite "), F.col("parent_task"), F.lit(" is not completed"))
    return judged.select("seq", "peer", "task", *_decision(ok, reason), "parent_task")


def audit_prerequisites(checks: DataFrame, tasks: DataFrame, p2p: DataFrame, verter: DataFrame) -> DataFrame:
    """Stored attempts that break the prerequisite rule: (check_id, peer, task, parent_task)."""
    candidates = checks.distinct().withColumn("seq", F.col("id"))
    judged = guard_prerequisite(candidates, checks, tasks, p2p, verter)
    return judged.where(~F.col("accepted")).select(F.col("seq").alias("check_id"), "peer", "task", "parent_task")


# --- XP rule -----------------------------------------------------------------

def guard_xp(
    candidates: DataFrame, checks: DataFrame, p2p: DataFrame, verter: DataFrame, tasks: DataFrame
) -> DataFrame:
    """Judge XP awards (seq, check_id, xp_amount).

    The credited attempt must exist and the peer's latest attempt at its task
    must be complete (note: the latest attempt, not the credited one); the
    amount must be present and not above the task maximum.  Zero and negative
    amounts pass, an unknown task has no maximum.  Output (seq, check_id,
    xp_amount, accepted, reason).
    """
    attempts = checks.select(F.col("id").alias("check_id"), "peer", "task", F.lit(True).alias("__exists")).distinct()
    maxima = tasks.select(F.col("title").alias("task"), "max_xp")
    judged = (
        candidates.join(attempts, "check_id", "left")
        .join(task_completion(checks, p2p, verter), ["peer", "task"], "left")
        .join(maxima, "task", "left")
    )
    reason = (
        F.when(F.col("__exists").isNull(), F.lit("attempt does not exist"))
        .when(~F.coalesce(F.col("completed"), F.lit(False)), F.lit("latest attempt at the task is not complete"))
        .when(F.col("xp_amount").isNull(), F.lit("XP amount is missing"))
        .when(F.col("xp_amount") > F.col("max_xp"), F.lit("XP exceeds the task maximum"))
    )
    return judged.select(
        "seq", "check_id", "xp_amount", reason.isNull().alias("accepted"), reason.alias("reason")
    )


def audit_xp(xp: DataFrame, checks: DataFrame, p2p: DataFrame, verter: DataFrame, tasks: DataFrame) -> DataFrame:
    """Stored XP awards the XP rule refuses: (id, check_id, xp_amount)."""
    candidates = xp.distinct().withColumn("seq", F.col("id"))
    judged = guard_xp(candidates, checks, p2p, verter, tasks)
    return judged.where(~F.col("accepted")).select(F.col("seq").alias("id"), "check_id", "xp_amount")


# --- Start / verdict alternation ----------------------------------------------

def guard_event_sequence(
    candidates: DataFrame, stored: DataFrame | None = None, width: int = ORDER_BUCKET_WIDTH
) -> DataFrame:
    """Judge review or grader events (seq, check_id, state, time) per attempt, in seq order.

    An attempt's current state is its latest valid event (greatest time, then
    id) among stored and already accepted events.  A candidate with an invalid
    state is rejected; otherwise it is accepted exactly when (state is Start)
    differs from (current state is Start): Start follows a verdict or nothing,
    a verdict follows Start.  A back-dated accepted event need not become current.

    Attempts whose valid candidates never go back in time take the scalable
    path: every accepted event becomes current, a rejected one repeats the
    current class, so comparing with the previous valid candidate is exact and
    the ordered carry does it without a per-attempt task.  Attempts with a
    back-dated candidate are replayed exactly by a fold over their (few) events.
    Output (seq, check_id, state, accepted, reason) plus ``time``.
    """
    valid = is_label(F.col("state"))
    events = candidates.select("seq", "check_id", "state", "time").withColumn("__valid", valid).withColumn(
        "__start", F.col("state") == F.lit(START)
    )
    if stored is not None:
        current = latest_by(
            stored, ["check_id"], ["time", "id"], {"__cur_t": "time", "__cur_s": "state"}, where=is_label(F.col("state"))
        )
        events = events.join(current, "check_id", "left")
    else:
        events = events.withColumn("__cur_t", F.lit(None).cast("timestamp_ntz")).withColumn(
            "__cur_s", F.lit(None).cast("string")
        )
    before = F.when(F.col("__valid"), F.struct(F.col("time").alias("t"), F.col("__start").alias("s")))
    events = carry(events, ["check_id"], "seq", before, "__prev", width=width)
    back_dated = F.col("__valid") & F.coalesce(
        F.when(F.col("__prev").isNotNull(), F.col("time") < F.col("__prev.t")).otherwise(
            F.col("time") < F.col("__cur_t")
        ),
        F.lit(False),
    )
    # The judged events feed three branches (dirty keys, clean rows, the replay).
    events = materialize(events.withColumn("__back", back_dated))
    dirty_keys = events.groupBy("check_id").agg(F.bool_or("__back").alias("__dirty")).where(F.col("__dirty"))
    events = events.join(dirty_keys.select("check_id", "__dirty"), "check_id", "left")

    cur_start = F.coalesce(F.col("__cur_s") == F.lit(START), F.lit(False))
    prev_start = F.coalesce(F.col("__prev.s"), cur_start)
    clean = events.where(F.col("__dirty").isNull()).withColumn(
        "__ok", F.col("__valid") & (F.col("__start") != prev_start)
    )

    dirty = events.where(F.col("__dirty").isNotNull())
    replay = _replay_dirty(dirty)
    dirty = dirty.join(replay, ["check_id", "seq"], "left").withColumn(
        "__ok", F.coalesce(F.col("__ok"), F.lit(False))
    )
    judged = clean.unionByName(dirty.select(*clean.columns))
    reason = (
        F.when(~F.col("__valid"), F.lit(INVALID_STATE))
        .when(F.col("__start"), F.lit("the attempt already has an open Start"))
        .otherwise(F.lit("verdict without an open Start"))
    )
    return judged.select("seq", "check_id", "state", *_decision(F.col("__ok"), reason), "time")


def _replay_dirty(dirty: DataFrame) -> DataFrame:
    """Exact sequential replay for attempts with back-dated events: (check_id, seq, __ok=true) per accepted event.

    The fold runs inside the JVM (``aggregate`` over the attempt's events sorted
    by seq), one attempt per row; an attempt's review log holds a handful of events.
    """
    per_key = dirty.groupBy("check_id").agg(
        F.array_sort(F.collect_list(F.struct("seq", "time", "__valid", "__start"))).alias("__events"),
        F.first("__cur_t", ignorenulls=True).alias("__cur_t"),
        F.first("__cur_s", ignorenulls=True).alias("__cur_s"),
    )
    init = F.struct(
        F.col("__cur_t").alias("t"),
        F.coalesce(F.col("__cur_s") == F.lit(START), F.lit(False)).alias("s"),
        F.array().cast("array<bigint>").alias("ok"),
    )

    def step(acc, e):
        accept = e["__valid"] & (e["__start"] != acc["s"])
        becomes_current = acc["t"].isNull() | (e["time"] >= acc["t"])
        return F.when(
            accept,
            F.struct(
                F.when(becomes_current, e["time"]).otherwise(acc["t"]).alias("t"),
                F.when(becomes_current, e["__start"]).otherwise(acc["s"]).alias("s"),
                F.array_append(acc["ok"], e["seq"]).alias("ok"),
            ),
        ).otherwise(acc)

    folded = per_key.select("check_id", F.aggregate("__events", init, step).alias("__state"))
    return folded.select("check_id", F.explode("__state.ok").alias("seq")).withColumn("__ok", F.lit(True))


def audit_event_sequences(events: DataFrame, width: int = ORDER_BUCKET_WIDTH) -> DataFrame:
    """Stored events that break the alternation when replayed in id order: (id, check_id, state, time)."""
    candidates = events.distinct().withColumn("seq", F.col("id"))
    judged = guard_event_sequence(candidates, None, width)
    return judged.where(~F.col("accepted")).select(F.col("seq").alias("id"), "check_id", "state", "time")


# --- turnstile rule -------------------------------------------------------------

def guard_presence_sequence(
    candidates: DataFrame, stored: DataFrame | None = None, width: int = ORDER_BUCKET_WIDTH
) -> DataFrame:
    """Judge turnstile events (seq, peer, state, ...) in seq order per peer.

    The previous state is the state of the peer's row with the greatest id among
    stored and accepted rows.  NULL states are rejected; a state equal to the
    previous one is rejected; the first event of a peer always passes.  A
    rejected event repeats the previous state, so the previous non-NULL
    candidate's state is exact and the ordered carry computes it without
    sending a busy badge to one task.  Output the candidate columns plus
    ``accepted`` and ``reason``.
    """
    events = carry(candidates, ["peer"], "seq", F.col("state"), "__prev", width=width)
    if stored is not None:
        last = latest_by(stored, ["peer"], ["id"], {"__last": "state"})
        events = events.join(last, "peer", "left")
    else:
        events = events.withColumn("__last", F.lit(None).cast("int"))
    previous = F.coalesce(F.col("__prev"), F.col("__last"))
    ok = F.col("state").isNotNull() & (previous.isNull() | (F.col("state") != previous))
    reason = F.when(F.col("state").isNull(), F.lit("state is missing")).otherwise(
        F.lit("state repeats the previous state")
    )
    return events.select(*candidates.columns, *_decision(ok, reason))


def audit_presence_sequences(time_tracking: DataFrame, width: int = ORDER_BUCKET_WIDTH) -> DataFrame:
    """Stored turnstile events that repeat the previous state in id order: (id, peer, date, time, state)."""
    candidates = time_tracking.distinct().withColumn("seq", F.col("id"))
    judged = guard_presence_sequence(candidates, None, width)
    return judged.where(~F.col("accepted")).select("id", "peer", "date", "time", "state")
