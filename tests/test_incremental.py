"""Incremental state tables: merges equal a rebuild, write what they touch, and outlive a session's settings."""

import shutil
from collections import Counter

from pyspark.sql import functions as F

from peerlytics.plans import incremental, state
from peerlytics.session import new_run_folder
from peerlytics.sources.tables import read_dataset, read_table
from tests.compare import rows_of


def test_review_state_merges_equal_rebuild_and_write_what_they_touch(spark, odd):
    p2p = read_table(spark, odd, "p2p")
    root = new_run_folder(spark, "test-incremental")
    table = incremental.event_state_table(spark, f"{root}/review")
    cuts = [0, 15000, 20000, 23000, 10**9]
    incremental.load_event_state(table, p2p.where(F.col("id") < cuts[1]))
    for lo, hi in zip(cuts[1:], cuts[2:]):
        incremental.upsert_event_state(table, p2p.where((F.col("id") >= lo) & (F.col("id") < hi)))
    got = rows_of(table.read().select("check_id", "state"))
    assert got == rows_of(state.latest_review_status(p2p))

    before = table.versions()
    one = p2p.where(F.col("check_id") == F.lit(5))
    incremental.upsert_event_state(table, one)
    assert table.versions() == before | {max(before) + 1: 1}


def test_a_table_opened_under_other_settings_keeps_its_rows(spark, odd):
    p2p = read_table(spark, odd, "p2p")
    path = f"{new_run_folder(spark, 'test-reopened')}/review"
    incremental.load_event_state(incremental.event_state_table(spark, path), p2p)
    other = spark.newSession()
    other.conf.set("spark.sql.shuffle.partitions", "5")
    table = incremental.event_state_table(other, path)
    before = rows_of(table.read())
    incremental.upsert_event_state(table, read_table(other, odd, "p2p").where(F.col("check_id") % 3 == 0))
    assert rows_of(table.read()) == before


def test_many_merges_end_in_one_version(spark):
    path = f"{new_run_folder(spark, 'test-versions')}/state"
    table = incremental.KeyedStateTable(spark, path, ["k"], "k long, v long")
    assert table.read().count() == 0
    for v in range(4):
        rows = spark.createDataFrame([(v, v), (0, 10 * v)][: 1 + (v > 0)], "k long, v long")
        table.merge(lambda stored, rows=rows: rows, rows.select("k"))
    assert rows_of(table.read()) == rows_of(spark.createDataFrame([(0, 30), (1, 1), (2, 2), (3, 3)], "k long, v long"))
    assert len(table.versions()) < 4


def test_a_merge_that_dies_leaves_the_table_as_it_was(spark):
    path = f"{new_run_folder(spark, 'test-crash')}/state"
    table = incremental.KeyedStateTable(spark, path, ["k"], "k long, v long")
    table.replace_all(spark.range(1000).select(F.col("id").alias("k"), F.lit(1).cast("long").alias("v")))
    before = rows_of(table.read())
    (version,) = table.versions()
    # What a crash leaves: some files of the next version, and a manifest that was never moved into place.
    half = table.read().where("k < 250").withColumn("version", F.lit(version + 1).cast("long"))
    half.write.parquet(table._folder(version + 1))
    half.write.parquet(f"{path}/manifests/slot={version + 1}/_temporary/0")
    assert rows_of(table.read()) == before
    table.merge(lambda stored: stored.withColumn("v", F.col("v") + 1), spark.createDataFrame([(3,), (5000,)], "k long"))
    assert rows_of(table.read()) == before - Counter([(3, 1)]) + Counter([(3, 2)])


def test_old_versions_are_no_longer_opened(spark, tmp_path):
    table = incremental.KeyedStateTable(spark, f"{tmp_path}/state", ["k"], "k long, v long")
    for v in range(12):
        table.put(spark.createDataFrame([(k, v) for k in range(3)], "k long, v long"))
    current = table.versions()
    for folder in (tmp_path / "state" / "rows").iterdir():
        if int(folder.name.split("-")[1]) not in current:
            shutil.rmtree(folder)  # made by this test
    assert rows_of(table.read()) == Counter([(k, 11) for k in range(3)])
    assert len(list((tmp_path / "state" / "manifests").iterdir())) == incremental.MANIFESTS


def test_task_completion_merges_equal_rebuild(spark, odd):
    ds = read_dataset(spark, odd)
    root = new_run_folder(spark, "test-completion")
    tables = incremental.completion_tables(spark, root)
    split = 9000
    below = {n: ds.table(n).where(F.col("id") < split) for n in ("checks", "p2p", "verter")}
    above = {n: ds.table(n).where(F.col("id") >= split) for n in ("checks", "p2p", "verter")}
    incremental.load_task_completion(tables, below["checks"], below["p2p"], below["verter"])
    incremental.upsert_task_completion(tables, above["checks"], above["p2p"], above["verter"])
    assert rows_of(tables[3].read().select("peer", "task", "completed")) == rows_of(
        state.task_completion(ds.checks, ds.p2p, ds.verter)
    )


def test_ended_keys_are_gone(spark):
    table = incremental.KeyedStateTable(spark, f"{new_run_folder(spark, 'test-ended')}/state", ["k"], "k long, v long", live="v > 0")
    table.put(spark.createDataFrame([(1, 5), (2, 6), (3, 0)], "k long, v long"))
    table.put(spark.createDataFrame([(1, 0)], "k long, v long"))
    assert rows_of(table.read()) == Counter([(2, 6)])
    for v in (7, 8, 9):
        table.put(spark.createDataFrame([(4, v)], "k long, v long"))
    assert rows_of(table.read()) == Counter([(2, 6), (4, 9)]) and sum(table.versions().values()) < 5
