"""The ordered carry gives the same answers whatever the bucket width.

Tiny widths force every key across many buckets, so the border pass and the
join back are exercised; the default width keeps each key in one bucket here.
"""

import datetime as dt

from pyspark.sql import functions as F

from peerlytics.operators.ids import assign_ids
from peerlytics.operators.sequence import carry, run_starts
from peerlytics.plans import guards, state
from peerlytics.sources.tables import read_dataset, read_table
from tests.compare import rows_of


def test_visits_do_not_depend_on_bucket_width(spark, odd):
    tt = read_table(spark, odd, "time_tracking")
    assert rows_of(state.visits(tt, width=7)) == rows_of(state.visits(tt))


def test_outcome_runs_do_not_depend_on_bucket_width(spark, odd):
    ds = read_dataset(spark, odd)
    small = state.outcome_runs(ds.checks, ds.p2p, ds.xp, ds.tasks, width=5)
    assert rows_of(small) == rows_of(state.outcome_runs(ds.checks, ds.p2p, ds.xp, ds.tasks))


def test_sequence_audits_do_not_depend_on_bucket_width(spark, odd):
    p2p = read_table(spark, odd, "p2p")
    assert rows_of(guards.audit_event_sequences(p2p, width=3)) == rows_of(guards.audit_event_sequences(p2p))
    tt = read_table(spark, odd, "time_tracking")
    assert rows_of(guards.audit_presence_sequences(tt, width=11)) == rows_of(guards.audit_presence_sequences(tt))


def test_carry_handles_null_keys_gaps_and_both_directions(spark):
    rows = [
        ("a", 1, None), ("a", 2, "x"), ("a", 3, None), ("a", 9, "y"), ("a", 10, None),
        (None, 4, "n"), (None, 5, None), ("b", 6, None),
    ]
    df = spark.createDataFrame(rows, "k string, o long, v string")
    fwd = carry(df, ["k"], "o", F.col("v"), "p", width=2)
    got = {r.o: r.p for r in fwd.collect()}
    assert got == {1: None, 2: None, 3: "x", 9: "x", 10: "y", 4: None, 5: "n", 6: None}
    back = carry(df, ["k"], "o", F.col("v"), "p", backward=True, inclusive=True, width=2)
    got = {r.o: r.p for r in back.collect()}
    assert got == {1: "x", 2: "x", 3: "y", 9: "y", 10: None, 4: "n", 5: None, 6: None}


def test_run_starts_treat_null_as_a_value(spark):
    rows = [(1, True), (2, True), (3, None), (4, None), (5, True), (6, False), (7, False)]
    df = spark.createDataFrame([("d", o, v) for o, v in rows], "k string, o long, v boolean")
    got = {r.o: r.r for r in run_starts(df, ["k"], "o", "v", "r", width=3).collect()}
    assert got == {1: 1, 2: 1, 3: 3, 4: 3, 5: 5, 6: 6, 7: 6}


def test_assign_ids_are_dense_above_the_base_and_follow_seq(spark):
    seqs = [50, 3, 7, 1000, 12, 13, 999]
    rows = spark.createDataFrame([(s,) for s in seqs], "seq long")
    stored = spark.createDataFrame([(41,), (40,)], "id long")
    got = assign_ids(rows, "seq", F.max("id"), stored, width=4).collect()
    assert sorted((r.seq, r.id) for r in got) == [(s, 41 + i + 1) for i, s in enumerate(sorted(seqs))]
    empty = spark.createDataFrame([], "id long")
    got = assign_ids(rows, "seq", F.max("id"), empty, width=4).collect()
    assert sorted(r.id for r in got) == list(range(1, len(seqs) + 1))


def test_back_dated_verdict_does_not_become_current(spark):
    # Made-up review log: a Start at 10:00, a verdict back-dated to 09:00 (accepted,
    # but 10:00 stays current), then a second verdict at 11:00 (accepted).
    t = dt.datetime(2024, 1, 1)
    rows = [
        (1, 7, "Start", t.replace(hour=10)),
        (2, 7, "Success", t.replace(hour=9)),
        (3, 7, "Failure", t.replace(hour=11)),
        (4, 7, "Start", t.replace(hour=12)),
        (5, 7, "start", t.replace(hour=13)),
        (6, 8, "Failure", t.replace(hour=8)),
        (7, 8, None, t.replace(hour=9)),
    ]
    df = spark.createDataFrame(rows, "seq long, check_id long, state string, time timestamp_ntz")
    got = {r.seq: r.accepted for r in guards.guard_event_sequence(df, None, width=2).collect()}
    assert got == {1: True, 2: True, 3: True, 4: True, 5: False, 6: False, 7: False}


def test_visits_count_repeated_events_once(spark, odd):
    events = read_table(spark, odd, "time_tracking")
    assert rows_of(state.visits(events.union(events))) == rows_of(state.visits(events))
