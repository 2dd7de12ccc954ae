"""Derived state: the per-key lookups every report and guard builds on.

Each lookup covers every key at once (one DataFrame), so reports join it
instead of calling a function per row.  Event logs are append-only and the
current state is the latest valid row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlytics.functions.columns import DAY_US, is_label, moment_us, starts_with
from peerlytics.operators.latest import latest_by
from peerlytics.operators.sequence import ORDER_BUCKET_WIDTH, carry, run_starts
from peerlytics.schema import ENTRY, EXIT, SUCCESS
from peerlytics.session import materialize


def latest_status(events: DataFrame) -> DataFrame:
    """(check_id, state) of each attempt's latest valid event: greatest time, then greatest id.

    Rows with a label other than exactly Start, Success or Failure are ignored.
    Exact repeats cannot change a maximum, so no de-duplication pass is needed.
    """
    return latest_by(
        events,
        ["check_id"],
        ["time", "id"],
        {"state": "state"},
        where=is_label(F.col("state")),
    )


def latest_review_status(p2p: DataFrame) -> DataFrame:
    """Current peer-review state per attempt (check_id, state)."""
    return latest_status(p2p)


def latest_grader_status(verter: DataFrame) -> DataFrame:
    """Current grader state per attempt (check_id, state)."""
    return latest_status(verter)


def completion_flag(review_state, grader_state):
    """Complete: review passed and the grader passed or never ran; never NULL."""
    return F.coalesce(review_state == F.lit(SUCCESS), F.lit(False)) & (
        grader_state.isNull() | (grader_state == F.lit(SUCCESS))
    )


def check_completion(checks: DataFrame, p2p: DataFrame, verter: DataFrame) -> DataFrame:
    """(check_id, completed) for every distinct attempt id."""
    ids = checks.select(F.col("id").alias("check_id")).distinct()
    review = latest_review_status(p2p).withColumnRenamed("state", "review_state")
    grader = latest_grader_status(verter).withColumnRenamed("state", "grader_state")
    return (
        ids.join(review, "check_id", "left")
        .join(grader, "check_id", "left")
        .select("check_id", completion_flag(F.col("review_state"), F.col("grader_state")).alias("completed"))
    )


def latest_attempt(checks: DataFrame) -> DataFrame:
    """(peer, task, check_id): the attempt with the latest date per pair, greatest id on ties."""
    return latest_by(
        checks,
        ["peer", "task"],
        ["date", "id"],
        {"check_id": "id"},
        where=F.col("peer").isNotNull() & F.col("task").isNotNull() & F.col("date").isNotNull(),
    )


def task_completion(checks: DataFrame, p2p: DataFrame, verter: DataFrame) -> DataFrame:
    """(peer, task, completed) for every attempted pair, judged by its latest attempt only.

    A failed or open retry cancels an earlier pass.  Pairs never attempted are
    absent; consumers treat them as not completed.
    """
    latest = latest_attempt(checks)
    review = latest_review_status(p2p).withColumnRenamed("state", "review_state")
    grader = latest_grader_status(verter).withColumnRenamed("state", "grader_state")
    return (
        latest.join(review, "check_id", "left")
        .join(grader, "check_id", "left")
        .select("peer", "task", completion_flag(F.col("review_state"), F.col("grader_state")).alias("completed"))
    )


def block_starters(checks: DataFrame, block: str) -> DataFrame:
    """(peer, started): whether each peer with attempts attempted any task of the block."""
    return (
        checks.where(F.col("peer").isNotNull())
        .groupBy("peer")
        .agg(F.bool_or(starts_with(F.col("task"), block)).alias("started"))
    )


def block_tasks(tasks: DataFrame, block: str) -> DataFrame:
    return tasks.where(starts_with(F.col("title"), block))


def block_final_task(tasks: DataFrame, block: str) -> DataFrame:
    """(block, title): the block task no other block task requires; the greatest such title.

    At most one row; none when the block has no task.  Titles compare by code point.
    """
    members = block_tasks(tasks, block).select("title", "parent_task")
    required = members.select(F.col("parent_task").alias("title")).where(F.col("title").isNotNull())
    leaves = members.join(required, "title", "left_anti")
    return (
        leaves.agg(F.max("title").alias("title"))
        .where(F.col("title").isNotNull())
        .select(F.lit(block).alias("block"), "title")
    )


def visits(time_tracking: DataFrame, width: int = ORDER_BUCKET_WIDTH) -> DataFrame:
    """Each entry paired with the same peer's next exit by id, and the stay's length.

    Output (id, peer, date, time, exit_id, duration_us); the exit and duration are
    NULL while no later exit exists.  Consecutive entries can share an exit.
    """
    events = (
        time_tracking.where(F.col("state").isin(ENTRY, EXIT))
        .select("id", "peer", "date", "time", "state")
        .distinct()
        .withColumn("__at", moment_us(F.col("date"), F.col("time")))
    )
    exit_event = F.when(F.col("state") == EXIT, F.struct(F.col("id").alias("id"), F.col("__at").alias("at")))
    paired = carry(events, ["peer"], "id", exit_event, "__exit", backward=True, width=width)
    return paired.where(F.col("state") == ENTRY).select(
        "id",
        "peer",
        "date",
        "time",
        F.col("__exit.id").alias("exit_id"),
        (F.col("__exit.at") - F.col("__at")).alias("duration_us"),
    )


def long_stays_all_days(time_tracking: DataFrame, width: int = ORDER_BUCKET_WIDTH) -> DataFrame:
    """(day, peer, id) of every entry whose stay lasted strictly more than 24 hours."""
    return visits(time_tracking, width).where(F.col("duration_us") > F.lit(DAY_US)).select(
        F.col("date").alias("day"), "peer", "id"
    )


def latest_award(xp: DataFrame) -> DataFrame:
    """(check_id, xp_amount): the award that counts for each attempt, the non-NULL one with the greatest id."""
    return latest_by(xp, ["check_id"], ["id"], {"xp_amount": "xp_amount"}, where=F.col("xp_amount").isNotNull())


def reached_success(xp_amount, max_xp):
    """Whether XP reached 80% of the task's maximum, in whole numbers; NULL without either."""
    return xp_amount.cast("long") * 5 >= max_xp.cast("long") * 4


def check_outcomes(checks: DataFrame, p2p: DataFrame, xp: DataFrame, tasks: DataFrame) -> DataFrame:
    """(check_id, check_date, check_success) for every distinct attempt.

    check_date is the day of the attempt's earliest valid review event.
    check_success compares its XP (the non-NULL award with the greatest id) with
    80% of the task maximum in integer arithmetic; NULL without XP or task.
    """
    attempts = checks.select(F.col("id").alias("check_id"), "task").distinct()
    first_review = (
        p2p.where(is_label(F.col("state")))
        .groupBy("check_id")
        .agg(F.to_date(F.min("time")).alias("check_date"))
    )
    award = latest_award(xp)
    maxima = tasks.select(F.col("title").alias("task"), "max_xp")
    success = reached_success(F.col("xp_amount"), F.col("max_xp"))
    return (
        attempts.join(first_review, "check_id", "left")
        .join(award, "check_id", "left")
        .join(maxima, "task", "left")
        .select("check_id", "check_date", success.alias("check_success"))
    )


def outcome_runs_of(outcomes: DataFrame, width: int = ORDER_BUCKET_WIDTH) -> DataFrame:
    """Runs of equal check_success per check_date, in check_id order.

    A NULL day is a group of its own and NULL outcomes form runs of their own.
    Output one row per run: (check_date, check_success, status_count).  ``outcomes``
    is read more than once, so pass a materialised table where it is costly.
    """
    keyed = outcomes.select(
        "check_id",
        "check_date",
        "check_success",
        F.col("check_date").isNull().alias("__no_day"),
        F.coalesce(F.col("check_date"), F.date_from_unix_date(F.lit(0))).alias("__day"),
    )
    runs = run_starts(keyed, ["__no_day", "__day"], "check_id", "check_success", "__run", width=width)
    return runs.groupBy("__no_day", "__day", "check_success", "__run").agg(
        F.first("check_date").alias("check_date"), F.count(F.lit(1)).alias("status_count")
    ).select("check_date", "check_success", "status_count")


def outcome_runs(
    checks: DataFrame, p2p: DataFrame, xp: DataFrame, tasks: DataFrame, width: int = ORDER_BUCKET_WIDTH
) -> DataFrame:
    return outcome_runs_of(materialize(check_outcomes(checks, p2p, xp, tasks)), width)


def best_streaks(runs: DataFrame) -> DataFrame:
    """(day, max_success_count): the longest successful run of each day."""
    return (
        runs.where(F.col("check_success"))
        .groupBy("check_date")
        .agg(F.max("status_count").alias("max_success_count"))
        .select(F.col("check_date").alias("day"), "max_success_count")
    )


def daily_best_streak(
    checks: DataFrame, p2p: DataFrame, xp: DataFrame, tasks: DataFrame, width: int = ORDER_BUCKET_WIDTH
) -> DataFrame:
    """(day, max_success_count): the longest run of successful attempts per day."""
    return best_streaks(outcome_runs(checks, p2p, xp, tasks, width))


def attempt_status(
    checks: DataFrame, p2p: DataFrame, verter: DataFrame, xp: DataFrame, tasks: DataFrame
) -> DataFrame:
    """One dashboard row per attempt: latest review and grader state, completion, first review day, XP outcome."""
    attempts = checks.select(F.col("id").alias("check_id"), "peer", "task", "date").distinct()
    review = latest_review_status(p2p).withColumnRenamed("state", "review_state")
    grader = latest_grader_status(verter).withColumnRenamed("state", "grader_state")
    outcomes = check_outcomes(checks, p2p, xp, tasks)
    return (
        attempts.join(review, "check_id", "left")
        .join(grader, "check_id", "left")
        .join(outcomes, "check_id", "left")
        .select(
            "check_id",
            "peer",
            "task",
            "date",
            "review_state",
            "grader_state",
            completion_flag(F.col("review_state"), F.col("grader_state")).alias("completed"),
            "check_date",
            "check_success",
        )
    )
