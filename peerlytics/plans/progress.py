"""How peers move through the curriculum: the paths they take, and when their tasks counted as completed."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peerlytics.functions.columns import is_label
from peerlytics.operators.latest import latest_by
from peerlytics.plans.state import completion_flag, task_completion
from peerlytics.session import materialize


def task_paths(checks: DataFrame, p2p: DataFrame, verter: DataFrame, min_share: float) -> DataFrame:
    """(path, peers): runs of tasks that at least ``min_share`` of all peers completed directly one after another.

    A peer's completed tasks are ordered by the date, then the id, of their latest attempt.  Peers
    without a completed task don't count.  A long path can only be common if all its steps are, so each
    peer's order is cut at uncommon steps before longer paths are counted.  No order is longer than the
    catalogue of tasks.
    """
    latest = latest_by(
        checks, ["peer", "task"], ["date", "id"], {"date": "date", "id": "id"},
        where=F.col("peer").isNotNull() & F.col("task").isNotNull() & F.col("date").isNotNull(),
    )
    done = task_completion(checks, p2p, verter).where("completed").join(latest, ["peer", "task"])
    order = Window.partitionBy("peer").orderBy("date", "id")
    steps = materialize(done.select(
        "peer", "task", F.row_number().over(order).alias("place"), F.lead("task").over(order).alias("after")
    ))
    peers = steps.where("place = 1").count()
    least = -(-peers * Fraction(str(min_share)) // 1)  # exact, where a product of floats may be a little too large
    common = F.col("peers") >= int(least)
    pairs = steps.where("after IS NOT NULL").groupBy("task", "after").agg(F.count(F.lit(1)).alias("peers")).where(common)
    pairs = materialize(pairs)
    kept = steps.join(pairs.select("task", "after"), ["task", "after"], "left_semi")
    stretch = F.col("place") - F.row_number().over(Window.partitionBy("peer").orderBy("place"))
    stretches = kept.withColumn("stretch", stretch).groupBy("peer", "stretch").agg(
        F.array_sort(F.collect_list(F.struct("place", "task", "after"))).alias("steps")
    )
    size = F.size("steps")
    tasks = F.concat(F.array(F.col("steps")[0]["task"]), F.col("steps.after"))
    runs = F.flatten(F.transform(F.sequence(F.lit(1), size - 1), lambda first: F.transform(
        F.sequence(F.lit(3), size - first + 2), lambda length: F.slice(tasks, first, length)
    )))
    longer = stretches.where(size >= 2).select(F.explode(runs).alias("path")).groupBy("path").agg(F.count(F.lit(1)).alias("peers"))
    return pairs.select(F.array("task", "after").alias("path"), "peers").unionByName(longer.where(common))


def completion_history(checks: DataFrame, p2p: DataFrame, verter: DataFrame) -> DataFrame:
    """(peer, task, completed_from, completed_to): unbroken periods in which a task counted as completed.

    At any moment, attempts dated that day or before and events stamped by then are known, and
    :func:`peerlytics.plans.state.task_completion` over these decides.  A period ends with the first
    moment at which the task no longer counts, such as the midnight before a retry; its end is NULL if
    it still counts once everything is known.
    """
    attempts = checks.where("peer IS NOT NULL AND task IS NOT NULL AND date IS NOT NULL").select(
        F.col("id").alias("check_id"), "peer", "task", F.col("date").cast("timestamp_ntz").alias("begins")
    ).distinct()
    ends = F.lead("begins").over(Window.partitionBy("peer", "task").orderBy("begins", "check_id"))
    attempts = attempts.withColumn("ends", ends).where("ends IS NULL OR ends > begins")

    event = F.when(is_label(F.col("state")), F.struct("id", "state"))
    events = p2p.select("check_id", "time", event.alias("review")).unionByName(
        verter.select("check_id", "time", event.alias("grade")), allowMissingColumns=True
    )
    moments = events.where("review IS NOT NULL OR grade IS NOT NULL").groupBy("check_id", "time").agg(
        F.max("review").alias("review"), F.max("grade").alias("grade")
    )
    by_time = Window.partitionBy("check_id").orderBy("time")
    so_far = by_time.rowsBetween(Window.unboundedPreceding, 0)
    known = lambda log: F.last(F.col(f"{log}.state"), ignorenulls=True).over(so_far)
    states = moments.select(
        "check_id", "time", F.lead("time").over(by_time).alias("until"), completion_flag(known("review"), known("grade")).alias("completed")
    )
    periods = states.where("completed").join(attempts, "check_id").select(
        "peer", "task", F.greatest("time", "begins").alias("since"), F.least("until", "ends").alias("until")
    ).where("until IS NULL OR since < until")
    # Periods of one task never overlap, so those that touch follow each other directly.
    by_start = Window.partitionBy("peer", "task").orderBy("since")
    opens = F.coalesce(F.lag("until").over(by_start) != F.col("since"), F.lit(True))
    numbered = periods.withColumn("opens", opens).withColumn("period", F.count_if("opens").over(by_start))
    last = F.max(F.struct("since", "until"))
    return numbered.groupBy("peer", "task", "period").agg(F.min("since").alias("completed_from"), last.alias("last")).select(
        "peer", "task", "completed_from", F.col("last.until").alias("completed_to")
    )
