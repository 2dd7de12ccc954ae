"""Write-side derivations: the ledger, XP awards, turnstile commands and review commands.

Each ``*_decisions`` function is a lazy plan that decides what to write; the
``apply_*`` functions materialise the decisions once, append the accepted rows
to an :class:`~peerlytics.sources.store.AppendLog` with fresh ids and return
what was written.  Decisions are written before anything is read back, so a
lazy plan never re-reads its own appends.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlytics.functions.columns import is_label, moment, time_of_day
from peerlytics.operators.ids import assign_ids
from peerlytics.operators.latest import latest_by
from peerlytics.plans.guards import guard_prerequisite, guard_presence_sequence, guard_xp
from peerlytics.plans.state import latest_attempt, task_completion
from peerlytics.schema import ENTRY, EXIT, START, STATES, SUCCESS
from peerlytics.sources.store import AppendLog


# --- points ledger from review starts --------------------------------------------

def derive_transfers(p2p: DataFrame, checks: DataFrame) -> DataFrame:
    """(p2p_id, checking_peer, checked_peer, points_amount): one point per review Start.

    Self-reviews give a row with equal peers; verdicts give nothing.
    """
    starts = (
        p2p.where((F.col("state") == F.lit(START)) & F.col("checking_peer").isNotNull())
        .select(F.col("id").alias("p2p_id"), "check_id", "checking_peer")
        .distinct()
    )
    attempts = checks.where(F.col("peer").isNotNull()).select(
        F.col("id").alias("check_id"), F.col("peer").alias("checked_peer")
    ).distinct()
    return starts.join(attempts, "check_id").select(
        "p2p_id", "checking_peer", "checked_peer", F.lit(1).alias("points_amount")
    )


def ledger_drift(transferred_points: DataFrame, p2p: DataFrame, checks: DataFrame) -> DataFrame:
    """Pairs whose stored points differ from the points the review log implies."""
    stored = (
        transferred_points.where(F.col("points_amount").isNotNull())
        .distinct()
        .groupBy("checking_peer", "checked_peer")
        .agg(F.sum("points_amount").cast("long").alias("stored_points"))
    )
    derived = derive_transfers(p2p, checks).groupBy("checking_peer", "checked_peer").agg(
        F.count(F.lit(1)).alias("derived_points")
    )
    both = stored.join(derived, ["checking_peer", "checked_peer"], "full")
    return both.select(
        "checking_peer",
        "checked_peer",
        F.coalesce("stored_points", F.lit(0).cast("long")).alias("stored_points"),
        F.coalesce("derived_points", F.lit(0).cast("long")).alias("derived_points"),
    ).where(F.col("stored_points") != F.col("derived_points"))


def apply_transfers(log: AppendLog, batch_id: int | str) -> DataFrame:
    """Append one ledger row per review Start of the current tables; returns the derived rows."""
    current = log.current(before=batch_id)
    rows = derive_transfers(current.p2p, current.checks)
    numbered = assign_ids(rows, "p2p_id", F.max("id"), current.transferred_points)
    log.append("transferred_points", numbered.withColumn("seq", F.col("p2p_id")), batch_id)
    return log.batch("transferred_points", batch_id).select(
        F.col("seq").alias("p2p_id"), "checking_peer", "checked_peer", "points_amount"
    )


# --- XP awards ---------------------------------------------------------------------

def award_amount(max_xp, rate):
    """max_xp x rate with the rate rounded to single precision first, then half to even."""
    return F.bround(max_xp.cast("double") * rate.cast("float").cast("double")).cast("int")


def award_decisions(
    awards: DataFrame, checks: DataFrame, p2p: DataFrame, verter: DataFrame, tasks: DataFrame, xp: DataFrame
) -> DataFrame:
    """Judge award requests (seq, peer, task, rate) in seq order.

    The target is the peer's latest attempt at the task.  The amount must pass
    the XP rule, and a target is credited at most once: a target that already
    holds XP, or that an earlier accepted request credited, is refused.  Only
    the earliest otherwise valid request per target can be accepted, so the
    order dependence is a min-per-target aggregate, not a replay.
    Output (seq, check_id, xp_amount, accepted, reason).
    """
    targets = latest_attempt(checks)
    maxima = tasks.select(F.col("title").alias("task"), "max_xp", F.lit(True).alias("__known"))
    requests = (
        awards.select("seq", "peer", "task", "rate")
        .join(targets, ["peer", "task"], "left")
        .join(maxima, "task", "left")
        .withColumn(
            "xp_amount",
            F.when(F.col("check_id").isNotNull() & F.col("__known"), award_amount(F.col("max_xp"), F.col("rate"))),
        )
    )
    rule = guard_xp(
        requests.where(F.col("xp_amount").isNotNull()).select("seq", "check_id", "xp_amount"),
        checks, p2p, verter, tasks,
    ).select("seq", F.col("reason").alias("__rule"))
    credited = xp.select("check_id").distinct().withColumn("__credited", F.lit(True))
    judged = requests.join(rule, "seq", "left").join(credited, "check_id", "left")
    base_reason = (
        F.when(F.col("check_id").isNull(), F.lit("no attempt of the peer at the task"))
        .when(F.col("__known").isNull(), F.lit("unknown task"))
        .when(F.col("rate").isNull(), F.lit("rate is missing"))
        .when(F.col("__rule").isNotNull(), F.col("__rule"))
        .when(F.col("__credited"), F.lit("attempt already holds XP"))
    )
    judged = judged.withColumn("__base", base_reason)
    first = (
        judged.where(F.col("__base").isNull())
        .groupBy("check_id")
        .agg(F.min("seq").alias("__first"))
    )
    judged = judged.join(first, "check_id", "left")
    reason = F.coalesce(
        F.col("__base"),
        F.when(F.col("seq") != F.col("__first"), F.lit("attempt already credited by an earlier request")),
    )
    return judged.select("seq", "check_id", "xp_amount", reason.isNull().alias("accepted"), reason.alias("reason"))


def apply_awards(log: AppendLog, awards: DataFrame, batch_id: int | str) -> DataFrame:
    """Judge awards against the current tables and append accepted ones to xp with new ids."""
    current = log.current(before=batch_id)
    decisions = log.write_result(
        "award_decisions",
        award_decisions(awards, current.checks, current.p2p, current.verter, current.tasks, current.xp),
        batch_id,
    )
    accepted = decisions.where(F.col("accepted")).select("seq", "check_id", "xp_amount")
    log.append("xp", assign_ids(accepted, "seq", F.max("id"), current.xp), batch_id)
    return decisions


# --- turnstile commands ------------------------------------------------------------

def presence_events(commands: DataFrame) -> DataFrame:
    """Turnstile events for enter, leave and visit commands (seq, peer, ts, kind).

    enter gives an entry at ts, leave an exit at ts, visit an entry at ts and an
    exit ten minutes later (possibly the next day).  Output (seq, n, peer, date,
    time, state), n numbering the events of one command.
    """
    entry = F.struct(F.lit(1).alias("n"), F.lit(ENTRY).alias("state"), F.col("ts").alias("at"))
    exit_now = F.struct(F.lit(1).alias("n"), F.lit(EXIT).alias("state"), F.col("ts").alias("at"))
    exit_later = F.struct(
        F.lit(2).alias("n"), F.lit(EXIT).alias("state"), (F.col("ts") + F.expr("INTERVAL 10 MINUTES")).alias("at")
    )
    events = F.when(F.col("kind") == "enter", F.array(entry)).when(
        F.col("kind") == "leave", F.array(exit_now)
    ).when(F.col("kind") == "visit", F.array(entry, exit_later))
    return commands.select("seq", "peer", F.inline(events)).select(
        "seq", "n", "peer", F.to_date("at").alias("date"), time_of_day(F.col("at")).alias("time"), "state"
    )


def presence_decisions(commands: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Events of the commands judged by the turnstile rule in (seq, n) order."""
    events = presence_events(commands).withColumn("__order", F.col("seq") * 2 + F.col("n") - 1)
    judged = guard_presence_sequence(events.withColumnRenamed("seq", "__cmd").withColumnRenamed("__order", "seq"), stored)
    return judged.select(
        F.col("__cmd").alias("seq"), "n", "peer", "date", "time", "state", "accepted"
    )


def apply_presence(log: AppendLog, commands: DataFrame, batch_id: int | str, with_history: bool = True) -> DataFrame:
    """Judge turnstile commands and append accepted events with new ids in (seq, n) order."""
    current = log.current(before=batch_id)
    decisions = log.write_result(
        "presence_decisions",
        presence_decisions(commands, current.time_tracking if with_history else None),
        batch_id,
    )
    accepted = decisions.where(F.col("accepted")).withColumn("__order", F.col("seq") * 2 + F.col("n") - 1)
    numbered = assign_ids(accepted, "__order", F.max("id"), current.time_tracking)
    log.append(
        "time_tracking",
        numbered.withColumnRenamed("seq", "command_seq").withColumnRenamed("__order", "seq"),
        batch_id,
    )
    return decisions


# --- review commands -----------------------------------------------------------------

PEERS_AT_ONCE = 500
REPLAY_SCHEMA = (
    "seq long, checkee string, checker string, task string, state string, at timestamp_ntz, "
    "accepted boolean, reason string, stored_check long, created_by long"
)


def peer_task_state(checks: DataFrame, p2p: DataFrame, verter: DataFrame) -> DataFrame:
    """Per (peer, task): the latest attempt, its latest valid review event and latest grader state."""
    latest = latest_by(
        checks,
        ["peer", "task"],
        ["date", "id"],
        {"check_id": "id", "date": "date"},
        where=F.col("peer").isNotNull() & F.col("task").isNotNull() & F.col("date").isNotNull(),
    )
    review = latest_by(
        p2p, ["check_id"], ["time", "id"],
        {"rev_time": "time", "rev_id": "id", "rev_state": "state"},
        where=is_label(F.col("state")),
    )
    grader = latest_by(verter, ["check_id"], ["time", "id"], {"grader_state": "state"}, where=is_label(F.col("state")))
    return latest.join(review, "check_id", "left").join(grader, "check_id", "left")


def _replay(checkee: str, commands: list[dict], states: list[dict]) -> Iterator[tuple]:
    """Apply one peer's commands in seq order against the peer's task states; yields rows of REPLAY_SCHEMA.

    Order keys compare stored rows (0, id) below new rows (1, seq), because new
    ids are numbered above the stored ones in seq order.
    """
    latest = {}
    for s in states:
        review = (s["rev_time"], (0, s["rev_id"]), s["rev_state"]) if s["rev_state"] is not None else None
        latest[s["task"]] = {
            "date": s["date"], "order": (0, s["check_id"]), "stored": s["check_id"],
            "created_by": None, "review": review, "grader": s["grader_state"],
        }

    def completed(task: str) -> bool:
        s = latest.get(task)
        return bool(s and s["review"] and s["review"][2] == SUCCESS and s["grader"] in (None, SUCCESS))

    for c in sorted(commands, key=lambda c: c["seq"]):
        seq, task, label, at = c["seq"], c["task"], c["state"], c["at"]
        accepted, reason, stored_check, created_by = False, None, None, None
        if label not in STATES:
            reason = "state is not one of Start, Success, Failure"
        elif label == START:
            parent = c["parent_task"]
            if parent is not None and not completed(parent):
                reason = f"prerequisite {parent} is not completed"
            else:
                accepted, created_by = True, seq
                mine = {"date": c["as_of"], "order": (1, seq), "stored": None,
                        "created_by": seq, "review": (at, (1, seq), START), "grader": None}
                old = latest.get(task)
                if old is None or (mine["date"], mine["order"]) > (old["date"], old["order"]):
                    latest[task] = mine
        else:
            target = latest.get(task)
            if target is None:
                reason = "no attempt of the peer at the task"
            elif target["review"] is None or target["review"][2] != START:
                reason = "the latest attempt has no open Start"
            else:
                accepted, stored_check, created_by = True, target["stored"], target["created_by"]
                if (at, (1, seq)) > target["review"][:2]:
                    target["review"] = (at, (1, seq), label)
        yield seq, checkee, c["checker"], task, label, at, accepted, reason, stored_check, created_by


def _replay_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replay peer after peer; a row holds all commands and task states of one peer."""
    types = {"long": pa.int64(), "string": pa.string(), "timestamp_ntz": pa.timestamp("us"), "boolean": pa.bool_()}
    schema = pa.schema([(name, types[kind]) for name, kind in (c.split() for c in REPLAY_SCHEMA.split(", "))])
    for batch in batches:
        for start in range(0, batch.num_rows, PEERS_AT_ONCE):
            peers = batch.slice(start, PEERS_AT_ONCE).to_pylist()
            rows = [row for p in peers for row in _replay(p["checkee"], p["commands"], p["states"] or [])]
            columns = zip(*rows) if rows else [[] for _ in schema]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def review_command_replay(
    commands: DataFrame,
    checks: DataFrame,
    p2p: DataFrame,
    verter: DataFrame,
    tasks: DataFrame,
    as_of: dt.date,
) -> DataFrame:
    """Decide every review command (seq, checkee, checker, task, state, time) in seq order.

    All state a command reads belongs to its checkee (attempts, their review and
    grader events), so each checkee's commands are gathered in one row, beside that
    peer's task states, and replayed there.  Such a row never holds more than one peer,
    and different peers run in parallel.
    """
    parents = tasks.select(F.col("title").alias("task"), "parent_task")
    command = F.struct("seq", "checker", "task", "state", "at", "parent_task", "as_of")
    by_checkee = (
        commands.join(parents, "task", "left")
        .withColumn("as_of", F.lit(as_of).cast("date"))
        .withColumn("at", moment(F.col("as_of"), F.col("time")))
        .groupBy("checkee")
        .agg(F.collect_list(command).alias("commands"))
    )
    peers = commands.select(F.col("checkee").alias("peer")).distinct()
    relevant = checks.join(peers, "peer", "left_semi")
    state = F.struct("task", "check_id", "date", "rev_time", "rev_id", "rev_state", "grader_state")
    states = peer_task_state(relevant, p2p, verter).groupBy(F.col("peer").alias("checkee")).agg(F.collect_list(state).alias("states"))
    return by_checkee.join(states, "checkee", "left").mapInArrow(_replay_batches, REPLAY_SCHEMA)


def apply_review_commands(log: AppendLog, commands: DataFrame, as_of: dt.date, batch_id: int | str) -> DataFrame:
    """Register review commands: new attempts, review events and ledger rows, with fresh ids.

    Returns (seq, accepted, check_id, reason) per command; rejects are written
    with their reason as part of the batch result.
    """
    current = log.current(before=batch_id)
    replay = log.write_result(
        "review_replay",
        review_command_replay(commands, current.checks, current.p2p, current.verter, current.tasks, as_of),
        batch_id,
    )
    created = assign_ids(
        replay.where(F.col("accepted") & (F.col("state") == START)).select("seq", "checkee", "task"),
        "seq", F.max("id"), current.checks,
    )
    log.append(
        "checks",
        created.select("id", F.col("checkee").alias("peer"), "task", F.lit(as_of).cast("date").alias("date"), "seq"),
        batch_id,
    )
    new_ids = log.batch("checks", batch_id).select(F.col("seq").alias("created_by"), F.col("id").alias("__new_check"))
    resolved = replay.join(new_ids, "created_by", "left").withColumn(
        "check_id", F.when(F.col("accepted"), F.coalesce(F.col("stored_check"), F.col("__new_check")))
    )
    events = assign_ids(
        resolved.where(F.col("accepted")).select("seq", "check_id", "checker", "state", "at"),
        "seq", F.max("id"), current.p2p,
    )
    log.append(
        "p2p",
        events.select("id", "check_id", F.col("checker").alias("checking_peer"), "state", F.col("at").alias("time"), "seq"),
        batch_id,
    )
    points = assign_ids(
        resolved.where(F.col("accepted") & (F.col("state") == START)).select("seq", "checker", "checkee"),
        "seq", F.max("id"), current.transferred_points,
    )
    log.append(
        "transferred_points",
        points.select(
            "id", F.col("checker").alias("checking_peer"), F.col("checkee").alias("checked_peer"),
            F.lit(1).alias("points_amount"), "seq",
        ),
        batch_id,
    )
    return log.write_result(
        "review_decisions", resolved.select("seq", "accepted", "check_id", "reason"), batch_id
    )


# --- new attempts -------------------------------------------------------------------

class ConstraintViolation(ValueError):
    """A batch broke a declared constraint; nothing of it was written."""


def apply_attempts(log: AppendLog, batch: DataFrame, batch_id: int | str) -> DataFrame:
    """Append new attempts (seq, peer, task, date) through the prerequisite rule and the constraints.

    Guard rejects are skipped.  If an accepted row lacks a value or names a
    peer or task that does not exist, the whole batch fails with
    :class:`ConstraintViolation` and nothing is written.  Otherwise accepted
    rows get ids above the stored ones in seq order.  Returns the table after
    the append.
    """
    current = log.current(before=batch_id)
    judged = log.write_result(
        "attempt_decisions",
        guard_prerequisite(batch, current.checks, current.tasks, current.p2p, current.verter),
        batch_id,
    )
    accepted = batch.join(judged.where(F.col("accepted")).select("seq"), "seq", "left_semi")
    peers = current.peers.select(F.col("nickname").alias("peer"))
    titles = current.tasks.select(F.col("title").alias("task"))
    broken = (
        accepted.where(F.col("peer").isNull() | F.col("task").isNull() | F.col("date").isNull())
        .unionByName(accepted.join(peers, "peer", "left_anti"))
        .unionByName(accepted.join(titles, "task", "left_anti"))
    )
    if not broken.isEmpty():
        raise ConstraintViolation("accepted attempts break a NOT NULL or reference constraint; batch not written")
    log.append("checks", assign_ids(accepted, "seq", F.max("id"), current.checks), batch_id)
    return log.table("checks")
