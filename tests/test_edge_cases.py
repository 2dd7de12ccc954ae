"""Edge cases of the school's rules on small tables made up for each test."""

import datetime as dt

from pyspark.sql import functions as F

from peerlytics.plans import reports, state
from peerlytics.schema import SCHEMAS
from peerlytics.sources.tables import Dataset

D, T = dt.date, dt.datetime


def frame(spark, table, rows):
    return spark.createDataFrame(rows, SCHEMAS[table])


def dataset(spark, **rows):
    return Dataset(**{name: frame(spark, name, rows.get(name, [])) for name in SCHEMAS if name in Dataset.__annotations__})


def test_failed_retry_cancels_an_earlier_pass(spark):
    checks = frame(spark, "checks", [(1, "ana", "C1", D(2024, 1, 1)), (2, "ana", "C1", D(2024, 2, 1)),
                                     (3, "bo", "C1", D(2024, 1, 1)), (4, "bo", "C1", D(2024, 1, 1))])
    p2p = frame(spark, "p2p", [
        (1, 1, "x", "Start", T(2024, 1, 1, 9)), (2, 1, "x", "Success", T(2024, 1, 1, 10)),
        (3, 2, "x", "Start", T(2024, 2, 1, 9)), (4, 2, "x", "Failure", T(2024, 2, 1, 10)),
        # Same-day retry: the greater id wins, and its review passed.
        (5, 3, "x", "Start", T(2024, 1, 1, 9)), (6, 4, "x", "Start", T(2024, 1, 1, 9)), (7, 4, "x", "Success", T(2024, 1, 1, 9)),
    ])
    verter = frame(spark, "verter", [])
    got = {(r.peer, r.task): r.completed for r in state.task_completion(checks, p2p, verter).collect()}
    assert got == {("ana", "C1"): False, ("bo", "C1"): True}
    latest = {(r.peer, r.task): r.check_id for r in state.latest_attempt(checks).collect()}
    assert latest == {("ana", "C1"): 2, ("bo", "C1"): 4}


def test_stays_of_exactly_a_day_and_open_visits_are_not_long(spark):
    tt = frame(spark, "time_tracking", [
        (1, "ana", D(2024, 1, 1), "10:00:00", 1), (2, "ana", D(2024, 1, 2), "10:00:00", 2),
        (3, "bo", D(2024, 1, 1), "10:00:00", 1), (4, "bo", D(2024, 1, 1), "11:00:00", 1),
        (5, "bo", D(2024, 1, 2), "10:30:00", 2), (6, "cy", D(2024, 1, 1), "08:00:00", 1),
        (7, "cy", D(2024, 1, 1), "09:00:00", 3),
    ])
    visits = {r.id: (r.exit_id, r.duration_us) for r in state.visits(tt).collect()}
    hour = 3_600_000_000
    assert visits == {1: (2, 24 * hour), 3: (5, 24 * hour + hour // 2), 4: (5, 23 * hour + hour // 2), 6: (None, None)}
    assert sorted(r.id for r in reports.long_stays(tt, D(2024, 1, 1)).collect()) == [3]
    assert reports.long_stays(tt, D(2024, 1, 2)).count() == 0


def test_birth_month_share_and_noon(spark):
    # Made-up people: ida and ole are born in August, kai in November, and one has no birthday.
    peers = frame(spark, "peers", [("ida", D(1999, 8, 30)), ("ole", D(2003, 8, 2)), ("kai", D(2001, 11, 11)), ("bea", None)])
    entries = [
        ("ida", D(2024, 8, 1), "07:45:10"), ("ida", D(2025, 8, 19), "11:59:59"), ("ole", D(2024, 8, 8), "06:30:00"),
        ("ole", D(2024, 8, 9), "12:00:01"), ("ole", D(2024, 8, 10), "21:15:00"), ("ole", D(2024, 8, 11), "13:20:00"),
        ("ole", D(2024, 9, 3), "08:00:00"),  # not in the month of birth
        ("kai", D(2024, 11, 5), "12:00:00"),  # noon itself is late
        ("bea", D(2024, 8, 6), "05:00:00"),
    ]
    tt = frame(spark, "time_tracking", [(50 + 3 * i, p, d, t, 1) for i, (p, d, t) in enumerate(entries)])
    got = {r.month.strip(): r.early_entries for r in reports.birth_month_early_share(tt, peers).collect()}
    assert got == {"August": 50, "November": 0}


def test_xp_threshold_is_eighty_percent(spark):
    checks = frame(spark, "checks", [(1, "a", "T", D(2024, 1, 1)), (2, "a", "T", D(2024, 1, 2)), (3, "a", "U", D(2024, 1, 3))])
    p2p = frame(spark, "p2p", [(i, i, "x", "Start", T(2024, 1, i)) for i in (1, 2, 3)])
    xp = frame(spark, "xp", [(1, 1, 240), (2, 2, 239), (3, 3, 5), (4, 2, None)])
    tasks = frame(spark, "tasks", [("T", None, 300)])
    got = {r.check_id: r.check_success for r in state.check_outcomes(checks, p2p, xp, tasks).collect()}
    assert got == {1: True, 2: False, 3: None}


def test_branching_and_unknown_blocks(spark):
    tasks = frame(spark, "tasks", [("DO1", None, 1), ("DO2", "DO1", 1), ("DO5", "DO2", 1), ("DO6", "DO2", 1), ("DS1", None, 1)])
    assert [tuple(r) for r in state.block_final_task(tasks, "DO").collect()] == [("DO", "DO6")]
    assert [tuple(r) for r in state.block_final_task(tasks, "D").collect()] == [("D", "DS1")]
    assert state.block_final_task(tasks, "ZZ").count() == 0
    assert state.block_final_task(tasks, "D_").count() == 0


def test_block_overlap_without_peers_is_null(spark):
    peers = frame(spark, "peers", [])
    checks = frame(spark, "checks", [(1, "ghost", "C1", D(2024, 1, 1))])
    assert tuple(reports.block_overlap(peers, checks, "C", "D").first()) == (None, None, None, None)
    pairs = reports.block_overlap_pairs(peers, checks, ["C", "D"]).collect()
    assert len(pairs) == 4 and all(r.started_block1 is None for r in pairs)


def test_self_transfer_and_repeats(spark):
    ledger = frame(spark, "transferred_points", [(1, "a", "a", 1), (2, "a", "b", 2), (2, "a", "b", 2), (3, "b", "a", None)])
    pairs = {(r.peer1, r.peer2): r.points_amount for r in reports.pair_balances(ledger).collect()}
    assert pairs == {("a", "a"): 0, ("a", "b"): 2, ("b", "a"): -2}
    peers = {r.peer: r.points_change for r in reports.peer_balances(ledger).collect()}
    assert peers == {"a": 2, "b": -2}


def test_block_overlap_pairs_of_a_hundred_blocks(spark):
    blocks = [f"B{i:02}" for i in range(100)]
    peers = frame(spark, "peers", [("ana", None), ("bo", None)])
    checks = frame(spark, "checks", [(1, "ana", "B07_x", D(2024, 1, 1)), (2, "ana", "B99_x", D(2024, 1, 1)), (3, "bo", "B99_y", D(2024, 1, 2))])
    got = {(r.block1, r.block2): tuple(r)[2:] for r in reports.block_overlap_pairs(peers, checks, blocks).collect()}
    assert len(got) == 10_000
    assert got["B07", "B99"] == (50, 100, 50, 0) and got["B00", "B07"] == (0, 50, 0, 50)
