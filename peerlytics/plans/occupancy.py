"""How many peers are on campus at once.

A level that rises and falls over the whole log would need one ordered pass over
all of it.  Here changes are first summed per second, so a day has at most 86,400
of them; each day adds up its own, on top of the level that earlier days leave.
No task holds more than one day of one badge, however busy the badge is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peerlytics.functions.columns import SECONDS_PER_DAY, US_PER_SECOND, moment_us
from peerlytics.operators.sequence import ORDER_BUCKET_WIDTH
from peerlytics.plans.state import visits
from peerlytics.session import busy_keys_split, materialize


def _levels(changes: DataFrame, keys: list[str]) -> DataFrame:
    """``changes`` (keys, day, second, change; one row per second) with ``level``, the sum up to and including it."""
    earlier = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    opening = (
        changes.groupBy(*keys, "day")
        .agg(F.sum("change").alias("net"))
        .select(*keys, "day", F.coalesce(F.sum("net").over(earlier), F.lit(0)).alias("opening"))
    )
    so_far = Window.partitionBy(*keys, "day").orderBy("second").rowsBetween(Window.unboundedPreceding, 0)
    return changes.join(opening, [*keys, "day"]).select(
        *keys, "day", "second", "change", (F.col("opening") + F.sum("change").over(so_far)).alias("level")
    )


def campus_occupancy(time_tracking: DataFrame, width: int = ORDER_BUCKET_WIDTH) -> DataFrame:
    """(day, peak_peers, peak_time): the most peers on campus at one moment of each day, and when that began.

    A stay lasts from its entry up to, but not including, its exit; stays without an exit
    or of no length are left out.  Overlapping stays of one peer count once.  Days on which
    nobody is on campus are absent.
    """
    entry = F.floor(moment_us(F.col("date"), F.col("time")) / US_PER_SECOND)
    stays = visits(time_tracking, width).where("duration_us > 0").select(
        "peer", entry.alias("start"), (entry + F.floor(F.col("duration_us") / US_PER_SECOND)).alias("end")
    )
    edge = lambda at, change: F.struct(F.col(at).alias("at"), F.lit(change).alias("change"))
    edges = stays.select("peer", F.inline(F.array(edge("start", 1), edge("end", -1)))).select(
        "peer",
        F.date_from_unix_date(F.floor(F.col("at") / SECONDS_PER_DAY).cast("int")).alias("day"),
        F.pmod("at", F.lit(SECONDS_PER_DAY)).cast("int").alias("second"),
        "change",
    )
    # Dealt out once: a badge's day then stays in one task for its sums, levels and openings.
    known = edges.where("peer IS NOT NULL AND day IS NOT NULL").repartition("peer", "day")
    edges = known.groupBy("peer", "day", "second").agg(F.sum("change").alias("change"))
    own = _levels(edges, ["peer"])
    present, was_present = F.col("level") > 0, F.col("level") > F.col("change")
    moves = materialize(
        own.where(present != was_present)
        .groupBy("day", "second")
        .agg(F.sum(F.when(present, 1).otherwise(-1)).alias("change"))
    )
    # Every day of the calendar begins with a change of zero, so days inside a long stay appear too.
    calendar = moves.agg(F.sequence(F.min("day"), F.max("day")).alias("days")).select(
        F.explode("days").alias("day"), F.lit(0).alias("second"), F.lit(0).cast("long").alias("change")
    )
    campus = _levels(moves.unionByName(calendar).groupBy("day", "second").agg(F.sum("change").alias("change")), [])
    peak = F.max(F.struct(F.col("level"), (-F.col("second")).alias("earliest")))
    return campus.groupBy("day").agg(peak.alias("peak")).where("peak.level > 0").select(
        "day",
        F.col("peak.level").alias("peak_peers"),
        (F.col("day").cast("timestamp_ntz") + F.make_dt_interval(secs=-F.col("peak.earliest"))).alias("peak_time"),
    )


def presence(time_tracking: DataFrame, width: int = ORDER_BUCKET_WIDTH) -> DataFrame:
    """(peer, day, since, until): when each peer was on campus on each day, in seconds of the day, without overlaps.

    Stays are those of :func:`campus_occupancy`; one that passes midnight has a row on each of its days.
    """
    entry = F.floor(moment_us(F.col("date"), F.col("time")) / US_PER_SECOND)
    stays = visits(time_tracking, width).where("duration_us > 0").select(
        "peer", entry.alias("start"), (entry + F.floor(F.col("duration_us") / US_PER_SECOND)).alias("end")
    )
    days = F.sequence(F.floor(F.col("start") / SECONDS_PER_DAY), F.floor((F.col("end") - 1) / SECONDS_PER_DAY))
    daily = stays.distinct().withColumn("number", F.explode(days))
    midnight = F.col("number") * SECONDS_PER_DAY
    edge = lambda second, change: F.struct(second.cast("int").alias("second"), F.lit(change).alias("change"))
    first = F.greatest(F.col("start") - midnight, F.lit(0))
    last = F.least(F.col("end") - midnight, F.lit(SECONDS_PER_DAY))
    # Dealt out once, for the sums and the levels of a badge's day.
    edges = daily.select("peer", "number", F.inline(F.array(edge(first, 1), edge(last, -1)))).repartition("peer", "number")
    edges = edges.groupBy("peer", "number", "second").agg(F.sum("change").alias("change"))
    order = Window.partitionBy("peer", "number").orderBy("second")
    level = F.sum("change").over(order.rowsBetween(Window.unboundedPreceding, 0))
    levels = edges.withColumn("level", level)
    turns = levels.where((F.col("level") > 0) != (F.col("level") > F.col("change")))
    spans = turns.withColumn("until", F.lead("second").over(order)).where("level > 0")
    return spans.select("peer", F.date_from_unix_date(F.col("number").cast("int")).alias("day"), F.col("second").alias("since"), "until")


def friends_on_campus(friends: DataFrame, time_tracking: DataFrame, width: int = ORDER_BUCKET_WIDTH) -> DataFrame:
    """(peer1, peer2, shared_us): how long two friends were on campus at the same time; peer1 is first by code point.

    A friendship counts once however often and in whichever direction it is listed.  Friends who
    never met on campus are absent.  Only the presence of one day meets at a time.
    """
    pairs = friends.where("peer1 != peer2").select(
        F.least("peer1", "peer2").alias("peer1"), F.greatest("peer1", "peer2").alias("peer2")
    ).distinct()
    # Befriended peers alone are paired with their exits.
    named = materialize(pairs.select(F.explode(F.array("peer1", "peer2")).alias("peer")).distinct())
    with busy_keys_split(time_tracking.sparkSession):
        spans = materialize(presence(time_tracking.join(named, "peer", "left_semi"), width))
    side = lambda n: spans.select(F.col("peer").alias(f"peer{n}"), "day", F.col("since").alias(f"since{n}"), F.col("until").alias(f"until{n}"))
    shared = F.least("until1", "until2") - F.greatest("since1", "since2")
    return (
        pairs.join(side(1), "peer1")
        .join(side(2), ["peer2", "day"])
        .select("peer1", "peer2", shared.alias("seconds"))
        .where("seconds > 0")
        .groupBy("peer1", "peer2")
        .agg((F.sum("seconds") * US_PER_SECOND).alias("shared_us"))
    )
