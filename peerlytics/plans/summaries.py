"""Figures for any period or grouping from small stored summaries instead of the whole log.

A summary is a sketch: a few kilobytes that stand for any number of rows and can be
merged with others.  New data adds summaries; what is stored is never counted again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peerlytics.functions.columns import is_label
from peerlytics.schema import START

QUANTILE_ACCURACY = 800  # ranks are off by about half a percent at most
COUNT_ACCURACY = 14  # counts are off by 0.8 percent, as a standard error


# --- how long reviews take ---------------------------------------------------

def reviews(p2p: DataFrame) -> DataFrame:
    """(day, duration_us) of each review: a verdict directly after a Start, by time and then id, on the verdict's day."""
    order = Window.partitionBy("check_id").orderBy("time", "id")
    events = p2p.where(is_label(F.col("state"))).distinct().select(
        "state", "time", F.lag(F.struct("state", "time")).over(order).alias("before")
    )
    closed = events.where((F.col("state") != START) & (F.col("before.state") == START))
    return closed.select(F.to_date("time").alias("day"), _us_between("before.time", "time").alias("duration_us"))


def _us_between(start: str, end: str):
    return F.timestamp_diff("MICROSECOND", F.col(start), F.col(end))


def daily_review_times(p2p: DataFrame) -> DataFrame:
    """(day, reviews, sketch): one summary per day with reviews."""
    return reviews(p2p).groupBy("day").agg(
        F.count(F.lit(1)).alias("reviews"), F.kll_sketch_agg_bigint("duration_us", QUANTILE_ACCURACY).alias("sketch")
    )


def review_time_quantiles(daily: DataFrame, periods: Sequence[tuple[dt.date, dt.date]]) -> DataFrame:
    """(first_day, last_day, reviews, median_us, p95_us) for each distinct period, from the daily summaries.

    Both days belong to the period.  ``reviews`` is exact.  About half of the period's reviews took at
    most ``median_us``, and 95% at most ``p95_us``; both are NULL if there were none.
    """
    asked = daily.sparkSession.createDataFrame(list(dict.fromkeys(periods)), "first_day date, last_day date")
    days = F.when(F.col("first_day") <= F.col("last_day"), F.sequence("first_day", "last_day"))
    merged = (
        asked.select("first_day", "last_day", F.explode(days).alias("day"))
        .join(daily, "day")
        .groupBy("first_day", "last_day")
        .agg(F.sum("reviews").alias("reviews"), F.kll_merge_agg_bigint("sketch").alias("sketch"))
    )
    at = lambda share: F.kll_sketch_get_quantile_bigint("sketch", F.lit(share))
    return asked.join(merged, ["first_day", "last_day"], "left").select(
        "first_day", "last_day", F.coalesce("reviews", F.lit(0).cast("long")).alias("reviews"),
        at(0.5).alias("median_us"), at(0.95).alias("p95_us"),
    )


# --- how many peers a block reaches --------------------------------------------

def monthly_reach(checks: DataFrame, blocks: Sequence[str]) -> DataFrame:
    """(block, month, sketch): the peers with attempts per listed block and month; block NULL stands for all tasks.

    A task belongs to every block whose prefix begins its title.  Summaries of later attempts can simply be
    added to stored ones: a peer or month that occurs in both counts once.
    """
    titles = F.array(*[F.lit(b) for b in dict.fromkeys(blocks)]).cast("array<string>")
    listed = F.filter(titles, lambda b: F.startswith(F.col("task"), b))
    attempts = checks.where("peer IS NOT NULL AND task IS NOT NULL AND date IS NOT NULL")
    return (
        attempts.select("peer", F.trunc("date", "month").alias("month"), F.explode(F.concat(listed, F.array(F.lit(None)))).alias("block"))
        .groupBy("block", "month")
        .agg(F.hll_sketch_agg("peer", COUNT_ACCURACY).alias("sketch"))
    )


def reach_by_block_and_month(monthly: DataFrame) -> DataFrame:
    """(block, month, peers): different peers with an attempt, from the monthly summaries.

    A NULL month stands for all months and a NULL block for all tasks, so there are rows per block
    and month, per block, per month, and one for everything.
    """
    months = F.array(F.col("month"), F.lit(None).cast("date"))
    return monthly.select("block", F.explode(months).alias("month"), "sketch").groupBy("block", "month").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("peers")
    )
