"""Reports on how peers work together, and on where the curriculum loses them.

As in :mod:`peerlytics.plans.reports`, every function takes DataFrames and
returns a DataFrame without an order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlytics.operators.components import components
from peerlytics.operators.sequence import ORDER_BUCKET_WIDTH, run_starts
from peerlytics.plans import state
from peerlytics.schema import START, SUCCESS
from peerlytics.session import materialize


def _reviews(p2p: DataFrame, checks: DataFrame, label: str) -> DataFrame:
    """(reviewer, reviewed, time) of every review event with this label; copies may repeat."""
    events = p2p.where((F.col("state") == label) & F.col("checking_peer").isNotNull())
    attempts = checks.where(F.col("peer").isNotNull()).select(
        F.col("id").alias("check_id"), F.col("peer").alias("reviewed")
    )
    return events.join(attempts, "check_id").select(F.col("checking_peer").alias("reviewer"), "reviewed", "time")


def recommendation_hits(
    recommendations: DataFrame, recommendation_times: DataFrame, p2p: DataFrame, checks: DataFrame
) -> DataFrame:
    """(id, peer, recommended_peer, hit): did the recommended peer later review the one who recommended them?

    A review counts from its Start, strictly after the recommendation.  ``hit`` is
    NULL when nobody logged the recommendation's time.  A pair's last Start decides,
    so one row per pair is joined, not every review.
    """
    made = recommendation_times.groupBy(F.col("recommendation_id").alias("id")).agg(F.min("time").alias("made"))
    last = _reviews(p2p, checks, START).groupBy(
        F.col("reviewer").alias("recommended_peer"), F.col("reviewed").alias("peer")
    ).agg(F.max("time").alias("last_start"))
    hit = F.when(F.col("made").isNotNull(), F.coalesce(F.col("last_start") > F.col("made"), F.lit(False)))
    return (
        recommendations.distinct()
        .join(made, "id", "left")
        .join(last, ["recommended_peer", "peer"], "left")
        .select("id", "peer", "recommended_peer", hit.alias("hit"))
    )


def friends_overlap(friends: DataFrame, checks: DataFrame, p2p: DataFrame, verter: DataFrame) -> DataFrame:
    """(peer1, peer2, task): tasks that both friends have completed; peer1 is first by code point."""
    pairs = friends.where("peer1 != peer2").select(
        F.least("peer1", "peer2").alias("peer1"), F.greatest("peer1", "peer2").alias("peer2")
    ).distinct()
    done = state.task_completion(checks, p2p, verter).where("completed")
    first = done.select(F.col("peer").alias("peer1"), "task")
    second = done.select(F.col("peer").alias("peer2"), "task")
    return pairs.join(first, "peer1").join(second, ["peer2", "task"]).select("peer1", "peer2", "task")


def reviewer_load(p2p: DataFrame) -> DataFrame:
    """(day, reviewer, review_starts, busiest_share): reviews begun, beside the busiest reviewer's share of the day."""
    starts = (
        p2p.where((F.col("state") == START) & F.col("checking_peer").isNotNull())
        .select("id", "check_id", F.to_date("time").alias("day"), F.col("checking_peer").alias("reviewer"), "time")
        .distinct()
    )
    loads = starts.groupBy("day", "reviewer").agg(F.count(F.lit(1)).alias("review_starts"))
    busiest = loads.groupBy("day").agg((F.max("review_starts") / F.sum("review_starts")).alias("busiest_share"))
    return loads.join(busiest, "day").select("day", "reviewer", "review_starts", "busiest_share")


def peer_streaks(
    checks: DataFrame, p2p: DataFrame, xp: DataFrame, tasks: DataFrame, width: int = ORDER_BUCKET_WIDTH
) -> DataFrame:
    """(peer, longest_streak): each peer's longest run of successful attempts, in id order over all days and tasks."""
    attempts = checks.where(F.col("peer").isNotNull()).select(F.col("id").alias("check_id"), "peer").distinct()
    outcomes = materialize(
        attempts.join(state.check_outcomes(checks, p2p, xp, tasks), "check_id").select("check_id", "peer", "check_success")
    )
    runs = run_starts(outcomes, ["peer"], "check_id", "check_success", "run", width=width)
    lengths = runs.groupBy("peer", "run").agg(F.count_if("check_success").alias("successes"))
    return lengths.groupBy("peer").agg(F.max("successes").alias("longest_streak"))


def task_funnel(peers: DataFrame, tasks: DataFrame, checks: DataFrame, p2p: DataFrame, verter: DataFrame) -> DataFrame:
    """(task, ready_peers, started_peers, completed_peers), each a subset of the one before.

    Ready for a task are the peers who completed its prerequisite, or all peers if it has
    none.  Peers who skipped the prerequisite count nowhere.
    """
    roster = peers.where(F.col("nickname").isNotNull()).select(F.col("nickname").alias("peer")).distinct()
    catalogue = tasks.select(F.col("title").alias("task"), "parent_task").distinct()
    attempted = (
        state.task_completion(checks, p2p, verter)
        .join(roster, "peer", "left_semi")
        .join(catalogue, "task")
    )
    # A peer's list of completed tasks is never longer than the catalogue.
    done = attempted.where("completed").groupBy("peer").agg(F.collect_set("task").alias("done"))
    free = F.col("parent_task").isNull() | F.coalesce(F.array_contains("done", F.col("parent_task")), F.lit(False))
    progress = (
        attempted.join(done, "peer", "left")
        .where(free)
        .groupBy("task")
        .agg(F.count(F.lit(1)).alias("started"), F.count_if("completed").alias("completed"))
    )
    passed = attempted.where("completed").groupBy(F.col("task").alias("parent_task")).agg(F.count(F.lit(1)).alias("passed"))
    everyone = roster.agg(F.count(F.lit(1))).scalar()
    none = F.lit(0).cast("long")
    return (
        catalogue.join(passed, "parent_task", "left")
        .join(progress, "task", "left")
        .select(
            "task",
            F.when(F.col("parent_task").isNull(), everyone).otherwise(F.coalesce("passed", none)).alias("ready_peers"),
            F.coalesce("started", none).alias("started_peers"),
            F.coalesce("completed", none).alias("completed_peers"),
        )
    )


def review_circles(p2p: DataFrame, checks: DataFrame) -> DataFrame:
    """(peer, circle, members): groups of peers connected by having passed each other's attempts.

    Two peers are linked when each gave the other at least one Success.  A circle is named
    after its first member by code point; peers without a link are absent.
    """
    passed = _reviews(p2p, checks, SUCCESS).where("reviewer != reviewed")
    links = (
        passed.groupBy(F.least("reviewer", "reviewed").alias("a"), F.greatest("reviewer", "reviewed").alias("b"))
        .agg(F.bool_or(F.col("reviewer") < F.col("reviewed")).alias("up"), F.bool_or(F.col("reviewer") > F.col("reviewed")).alias("down"))
        .where("up AND down")
    )
    circles = components(links.select("a", "b"))
    sizes = circles.groupBy("component").agg(F.count(F.lit(1)).alias("members"))
    return circles.join(sizes, "component").select(F.col("node").alias("peer"), F.col("component").alias("circle"), "members")


def reviewer_rank(p2p: DataFrame, checks: DataFrame, damping: float = 0.85, tolerance: float = 5e-4) -> DataFrame:
    """(peer, score): peers ranked by whose approval they earned; all scores add up to 1.

    Each reviewer hands ``damping`` of their own score on to the peers they passed, in equal parts,
    and those who passed nobody hand it to all; everyone gets an equal share of the rest.  A pair
    counts once however often one passed the other.  Every score is within ``tolerance`` of the exact
    one, relative to it: a change below that share of the least possible score can't add up to more.
    """
    passed = _reviews(p2p, checks, SUCCESS).where("reviewer != reviewed").select("reviewer", "reviewed").distinct()
    parts = passed.groupBy("reviewer").agg((1 / F.count(F.lit(1))).alias("part"))
    links = materialize(passed.join(parts, "reviewer"))
    peers = links.select(F.inline(F.array(
        F.struct(F.col("reviewer").alias("peer"), F.lit(True).alias("gives")), F.struct(F.col("reviewed").alias("peer"), F.lit(False).alias("gives"))
    ))).groupBy("peer").agg(F.bool_or("gives").alias("gives"))
    n = peers.count()
    if not n:
        return peers.select("peer", F.lit(0.0).alias("score"))
    scores = materialize(peers.withColumn("score", F.lit(1 / n)))
    idle = scores.where("NOT gives").count() / n  # score of those who passed nobody
    change = 1.0
    while change > tolerance * (1 - damping) / n:
        earned = links.join(scores.select(F.col("peer").alias("reviewer"), "score"), "reviewer").groupBy(
            F.col("reviewed").alias("peer")
        ).agg(F.sum(F.col("part") * F.col("score")).alias("earned"))
        score = F.lit((1 - damping) / n + damping * idle / n) + damping * F.coalesce("earned", F.lit(0.0))
        scores = materialize(scores.select("peer", "gives", F.col("score").alias("before")).join(earned, "peer", "left").select(
            "peer", "gives", "before", score.alias("score")
        ))
        change, idle = scores.agg(
            F.max(F.abs(F.col("score") - F.col("before"))), F.sum(F.when(F.col("gives"), 0.0).otherwise(F.col("score")))
        ).first()
    return scores.select("peer", "score")


def prerequisites(tasks: DataFrame) -> DataFrame:
    """(task, required, steps): all direct (1) and indirect prerequisites of each task.

    A chain ends at a task without a prerequisite, after one missing from ``tasks``, or before it repeats itself.
    """
    parents = materialize(tasks.where("parent_task IS NOT NULL").select("title", "parent_task").distinct())
    reached = parents.select(
        F.col("title").alias("task"), F.col("parent_task").alias("required"), F.lit(1).alias("steps"), F.array("parent_task").alias("chain")
    )
    found = []
    while not reached.isEmpty():
        found.append(reached.select("task", "required", "steps"))
        reached = materialize(
            reached.join(parents, F.col("required") == F.col("title"))
            .where(~F.array_contains("chain", F.col("parent_task")))
            .select("task", F.col("parent_task").alias("required"), (F.col("steps") + 1).alias("steps"),
                    F.concat("chain", F.array("parent_task")).alias("chain"))
        )
    return reduce(DataFrame.unionByName, found, tasks.sparkSession.createDataFrame([], "task string, required string, steps int"))


def task_ancestry(checks: DataFrame, tasks: DataFrame, p2p: DataFrame, verter: DataFrame) -> DataFrame:
    """(check_id, peer, task, missing_task, steps): attempts whose peer has not completed some prerequisite.

    ``steps`` is 1 for the task's own prerequisite, 2 for that one's, and so on.  Dates are not compared.
    """
    attempts = checks.where(F.col("task").isNotNull()).select(F.col("id").alias("check_id"), "peer", "task").distinct()
    done = state.task_completion(checks, p2p, verter).where("completed").select("peer", F.col("task").alias("required"))
    needed = attempts.join(prerequisites(tasks), "task")
    return needed.join(done, ["peer", "required"], "left_anti").select(
        "check_id", "peer", "task", F.col("required").alias("missing_task"), "steps"
    )
