"""Joins deal the rows of one very frequent key out to several tasks."""

import pytest
from pyspark.sql import functions as F

from peerlytics import session
from peerlytics.plans import occupancy
from peerlytics.session import busy_keys_split

SMALL = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
}


@pytest.fixture
def small_tasks(spark, monkeypatch):
    """Sizes at which a few thousand rows are many."""
    monkeypatch.setattr(session, "BUSY_KEY_BYTES", "8k")
    before = {name: spark.conf.get(name, None) for name in SMALL}
    for name, value in SMALL.items():
        spark.conf.set(name, value)
    yield spark
    for name, value in before.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_friends_on_campus_splits_a_shared_badge(small_tasks, monkeypatch):
    spark, largest = small_tasks, []
    paired = occupancy.presence

    def watched(events, width):
        tasks = events.select("peer", "id").groupBy(F.spark_partition_id()).count()
        largest.append(tasks.agg(F.max("count")).first()[0])
        return paired(events, width)

    monkeypatch.setattr(occupancy, "presence", watched)
    busy = F.when(F.col("id") % 10 < 8, "kiosk").otherwise(F.concat(F.lit("p"), F.col("id") % 500))
    events = spark.range(0, 40_000, 1, 16).select(
        "id", busy.alias("peer"), F.expr("date'2024-01-01' + cast(id div 20000 AS int)").alias("date"),
        F.date_format(F.timestamp_seconds(F.col("id") % 20_000), "HH:mm:ss").alias("time"), (F.col("id") % 2 + 1).cast("int").alias("state"),
    )
    friends = spark.createDataFrame([("kiosk", "p8"), ("p8", "p9")], "peer1 string, peer2 string")
    occupancy.friends_on_campus(friends, events).collect()
    assert 0 < largest[0] < 16_000, largest  # the badge has 32,000 events


def test_settings_are_restored(spark):
    name = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    before = spark.conf.get(name, None)
    with pytest.raises(ValueError), busy_keys_split(spark):
        assert spark.conf.get(name) == "true"
        raise ValueError
    assert spark.conf.get(name, None) == before
