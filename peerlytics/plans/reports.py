"""The school's reports: point balances, presence, curriculum progress and streaks.

Every function takes DataFrames and parameters and returns a lazy DataFrame;
callers may filter, join or register the result, and Catalyst optimises the
whole plan.  No report orders its output.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlytics.functions.columns import DAY_US, month_name, starts_with, truncated_percent
from peerlytics.operators.netting import signed_pairs
from peerlytics.operators.sequence import ORDER_BUCKET_WIDTH
from peerlytics.plans import state
from peerlytics.schema import ENTRY, EXIT


def _kept_ledger(transferred_points: DataFrame) -> DataFrame:
    # Exact repeats count once; a row without an amount is ignored entirely.
    return transferred_points.where(F.col("points_amount").isNotNull()).distinct()


def pair_balances(transferred_points: DataFrame) -> DataFrame:
    """(peer1, peer2, points_amount): what peer1 earned reviewing peer2 minus the reverse.

    Both directions of every pair appear and zero nets are kept; a
    self-transfer gives one (a, a, 0) row.
    """
    signed = signed_pairs(_kept_ledger(transferred_points), "checking_peer", "checked_peer", "points_amount")
    return signed.groupBy("peer1", "peer2").agg(F.sum("amount").cast("int").alias("points_amount"))


def peer_balances(transferred_points: DataFrame) -> DataFrame:
    """(peer, points_change): points earned as reviewer minus points paid as reviewed peer.

    Aggregates the signed rows by peer directly instead of summing pair sums.
    """
    kept = _kept_ledger(transferred_points)
    earned = F.struct(F.col("checking_peer").alias("peer"), F.col("points_amount").alias("amount"))
    paid = F.struct(F.col("checked_peer").alias("peer"), (-F.col("points_amount")).alias("amount"))
    return (
        kept.select(F.inline(F.array(earned, paid)))
        .groupBy("peer")
        .agg(F.sum("amount").cast("int").alias("points_change"))
    )


def long_stays(time_tracking: DataFrame, day: dt.date | str, width: int = ORDER_BUCKET_WIDTH) -> DataFrame:
    """(peer, id) of entries on ``day`` whose stay lasted strictly more than 24 hours.

    Only that day's entries are paired, with exits of any date.
    """
    that_day = F.col("date") == F.lit(day).cast("date")
    events = time_tracking.where((F.col("state") == EXIT) | ((F.col("state") == ENTRY) & that_day))
    return state.visits(events, width).where(F.col("duration_us") > F.lit(DAY_US)).select("peer", "id")


def _completions(attempts: DataFrame, p2p: DataFrame, verter: DataFrame) -> DataFrame:
    """(peer, task) completed, among few attempts: other attempts' events leave before they are aggregated."""
    ids = attempts.select(F.col("id").alias("check_id"))
    events = [log.join(ids, "check_id", "left_semi") for log in (p2p, verter)]
    return state.task_completion(attempts, *events).where(F.col("completed"))


def block_finishers(tasks: DataFrame, checks: DataFrame, p2p: DataFrame, verter: DataFrame, block: str) -> DataFrame:
    """(peer): peers whose latest attempt at the block's final task is complete."""
    final = state.block_final_task(tasks, block).select(F.col("title").alias("task"))
    # Only attempts at the final task matter; the semi join is pushed below the
    # latest-attempt aggregate because task is one of its grouping keys.
    relevant = checks.join(final, "task", "left_semi")
    done = _completions(relevant, p2p, verter)
    return done.select("peer").distinct()


def block_finishers_by_block(
    tasks: DataFrame, checks: DataFrame, p2p: DataFrame, verter: DataFrame, blocks: Sequence[str]
) -> DataFrame:
    """(block, peer) for every listed block in one job; repeated blocks count once."""
    unique = list(dict.fromkeys(blocks))
    if not unique:
        return checks.sparkSession.createDataFrame([], "block string, peer string")
    finals = reduce(DataFrame.unionByName, [state.block_final_task(tasks, b) for b in unique])
    finals = finals.select("block", F.col("title").alias("task"))
    relevant = checks.join(finals.select("task").distinct(), "task", "left_semi")
    done = _completions(relevant, p2p, verter)
    return done.join(finals, "task").select("block", "peer").distinct()


def _start_flags(checks: DataFrame, blocks: Sequence[str]) -> DataFrame:
    """(peer, s0, s1, ...): one pass over the attempts computes every block flag."""
    return (
        checks.where(F.col("peer").isNotNull())
        .groupBy("peer")
        .agg(*[F.bool_or(starts_with(F.col("task"), b)).alias(f"s{i}") for i, b in enumerate(blocks)])
    )


def _roster_flags(peers: DataFrame, checks: DataFrame, blocks: Sequence[str]) -> DataFrame:
    roster = peers.select(F.col("nickname").alias("peer")).where(F.col("peer").isNotNull()).distinct()
    flags = _start_flags(checks, blocks)
    return roster.join(flags, "peer", "left").select(
        "peer", *[F.coalesce(F.col(f"s{i}"), F.lit(False)).alias(f"s{i}") for i in range(len(blocks))]
    )


def block_overlap(peers: DataFrame, checks: DataFrame, block1: str, block2: str) -> DataFrame:
    """One row of truncated percentages of all peers: started block 1, block 2, both, neither."""
    flags = _roster_flags(peers, checks, [block1, block2])
    n = F.count(F.lit(1))
    a, b = F.col("s0"), F.col("s1")
    return flags.agg(
        truncated_percent(F.count_if(a), n).alias("started_block1"),
        truncated_percent(F.count_if(b), n).alias("started_block2"),
        truncated_percent(F.count_if(a & b), n).alias("started_both_blocks"),
        truncated_percent(F.count_if(~a & ~b), n).alias("didnt_start_any_block"),
    )


def block_overlap_pairs(peers: DataFrame, checks: DataFrame, blocks: Sequence[str]) -> DataFrame:
    """block_overlap for every ordered pair of listed blocks, equal pairs included.

    One pass over the attempts marks the blocks that each peer started; peers are
    then counted per combination of blocks, and only that small table is expanded
    to the pair grid.  Any number of blocks may be listed.
    """
    unique = list(dict.fromkeys(blocks))
    if not unique:
        return checks.sparkSession.createDataFrame(
            [],
            "block1 string, block2 string, started_block1 int, started_block2 int, "
            "started_both_blocks int, didnt_start_any_block int",
        )
    flags = _roster_flags(peers, checks, unique)
    started = F.array(*[F.col(f"s{i}").cast("long") for i in range(len(unique))])
    per_mask = flags.groupBy(started.alias("mask")).agg(F.count(F.lit(1)).alias("n"))
    names, places = F.array(*map(F.lit, unique)), F.sequence(F.lit(0), F.lit(len(unique) - 1))
    side = lambda i, name, flag: (F.get(names, i).alias(name), F.get("mask", i).alias(flag))
    row = lambda i: F.transform(places, lambda j: F.struct(*side(i, "block1", "a"), *side(j, "block2", "b")))
    pairs = per_mask.select("n", F.inline(F.flatten(F.transform(places, row))))
    n, a, b = F.col("n"), F.col("a"), F.col("b")
    totals = pairs.groupBy("block1", "block2").agg(
        F.sum(n).alias("total"),
        F.sum(n * a).alias("c1"),
        F.sum(n * b).alias("c2"),
        F.sum(n * a * b).alias("both"),
        F.sum(n * (1 - a) * (1 - b)).alias("none"),
    )
    # The grid of requested pairs keeps every pair, with NULL percentages when no peer exists.
    requested = checks.sparkSession.createDataFrame(
        [(x, y) for x in unique for y in unique], "block1 string, block2 string"
    )
    return requested.join(totals, ["block1", "block2"], "left").select(
        "block1",
        "block2",
        truncated_percent(F.col("c1"), F.col("total")).alias("started_block1"),
        truncated_percent(F.col("c2"), F.col("total")).alias("started_block2"),
        truncated_percent(F.col("both"), F.col("total")).alias("started_both_blocks"),
        truncated_percent(F.col("none"), F.col("total")).alias("didnt_start_any_block"),
    )


def completed_two_not_third(
    peers: DataFrame, checks: DataFrame, p2p: DataFrame, verter: DataFrame, task1: str, task2: str, task3: str
) -> DataFrame:
    """(peer): peers who completed task1 and task2 but not task3 (never attempted is not completed)."""
    titles = list(dict.fromkeys([task1, task2, task3]))
    relevant = checks.where(F.col("task").isin(*titles))
    done = _completions(relevant, p2p, verter)
    flags = done.groupBy("peer").agg(
        *[F.bool_or(F.col("task") == F.lit(t)).alias(f"d{i}") for i, t in enumerate([task1, task2, task3])]
    )
    roster = peers.select(F.col("nickname").alias("peer")).distinct()
    return (
        flags.where(F.col("d0") & F.col("d1") & ~F.col("d2"))
        .select("peer")
        .join(roster, "peer", "left_semi")
    )


def streak_days(
    checks: DataFrame, p2p: DataFrame, xp: DataFrame, tasks: DataFrame, n: int, width: int = ORDER_BUCKET_WIDTH
) -> DataFrame:
    """(day): days whose longest run of successful attempts (by attempt id) is at least n."""
    return (
        state.daily_best_streak(checks, p2p, xp, tasks, width)
        .where(F.col("max_success_count") >= F.lit(n))
        .select("day")
    )


def early_arrivals(time_tracking: DataFrame, t: str, n: int) -> DataFrame:
    """(peer): peers with at least n entries strictly before time of day t (HH:MM:SS)."""
    entries = (
        time_tracking.where((F.col("state") == ENTRY) & (F.col("time") < F.lit(t)))
        .select("id", "peer", "date", "time", "state")
        .distinct()
    )
    return entries.groupBy("peer").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= F.lit(n)).select("peer")


def birth_month_early_share(time_tracking: DataFrame, peers: DataFrame) -> DataFrame:
    """(month, early_entries): per month, the truncated share of birth-month entries made before noon."""
    born = peers.where(F.col("birthday").isNotNull()).select(
        F.col("nickname").alias("peer"), F.month("birthday").alias("__born")
    ).distinct()
    entries = time_tracking.where(F.col("state") == ENTRY).distinct()
    matched = entries.join(born, "peer").where(F.month("date") == F.col("__born"))
    return (
        matched.groupBy(F.month("date").alias("__month"))
        .agg(
            truncated_percent(F.count_if(F.col("time") < F.lit("12:00:00")), F.count(F.lit(1))).alias(
                "early_entries"
            )
        )
        .select(month_name(F.col("__month")).alias("month"), "early_entries")
    )
