"""Laws of the reports, and the sequence rules against a direct sequential model on random logs."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from peerlytics.plans import guards, reports
from peerlytics.sources.tables import read_dataset, read_table

STATES = ["Start", "Success", "Failure", "start", None]


def test_pair_balances_are_antisymmetric_and_sum_to_zero(spark, odd):
    pairs = {(r.peer1, r.peer2): r.points_amount for r in reports.pair_balances(read_table(spark, odd, "transferred_points")).collect()}
    assert all(pairs[(b, a)] == -n for (a, b), n in pairs.items())
    assert sum(pairs.values()) == 0


def test_peer_balances_sum_pair_balances(spark, odd):
    ledger = read_table(spark, odd, "transferred_points")
    by_pairs = reports.pair_balances(ledger).groupBy("peer1").agg(F.sum("points_amount").alias("s"))
    got = {r.peer: r.points_change for r in reports.peer_balances(ledger).collect()}
    assert got == {r.peer1: r.s for r in by_pairs.collect()}
    assert sum(got.values()) == 0


def test_streaks_and_early_arrivals_shrink_as_n_grows(spark, odd):
    ds = read_dataset(spark, odd)
    sizes = [reports.streak_days(ds.checks, ds.p2p, ds.xp, ds.tasks, n).count() for n in (0, 1, 2, 3, 5)]
    assert sizes == sorted(sizes, reverse=True)
    sizes = [reports.early_arrivals(ds.time_tracking, "10:00:00", n).count() for n in (0, 1, 5, 20, 100)]
    assert sizes == sorted(sizes, reverse=True)


def _alternation_model(stored, candidates):
    """Replay candidates one by one; the current state is the latest accepted or stored event."""
    current = {}
    for eid, cid, state, time in stored:
        if state in ("Start", "Success", "Failure"):
            key = (time, eid)
            if cid not in current or key > current[cid][0]:
                current[cid] = (key, state)
    decisions = {}
    for seq, cid, state, time in sorted(candidates):
        cur_start = cid in current and current[cid][1] == "Start"
        ok = state in ("Start", "Success", "Failure") and (state == "Start") != cur_start
        decisions[seq] = ok
        if ok and (cid not in current or (time, seq) > current[cid][0]):
            current[cid] = ((time, seq), state)
    return decisions


event = st.tuples(st.integers(0, 2), st.sampled_from(STATES), st.integers(0, 30))


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(event, min_size=1, max_size=40), st.integers(0, 40), st.sampled_from([2, 5, 1 << 20]))
def test_alternation_guard_equals_sequential_model(spark, events, cut, width):
    base = dt.datetime(2024, 1, 1)
    rows = [(i, cid, state, base + dt.timedelta(minutes=m)) for i, (cid, state, m) in enumerate(events)]
    stored, candidates = rows[:cut], rows[cut:]
    stored_df = spark.createDataFrame(stored, "id long, check_id long, state string, time timestamp_ntz")
    cand_df = spark.createDataFrame(candidates, "seq long, check_id long, state string, time timestamp_ntz")
    got = {r.seq: r.accepted for r in guards.guard_event_sequence(cand_df, stored_df, width).collect()}
    assert got == _alternation_model(stored, candidates)


def _presence_model(stored, candidates):
    prev = {}
    for eid, peer, state in sorted(stored):
        prev[peer] = state
    decisions = {}
    for seq, peer, state in sorted(candidates):
        ok = state is not None and (prev.get(peer) is None or state != prev[peer])
        decisions[seq] = ok
        if ok:
            prev[peer] = state
    return decisions


move = st.tuples(st.sampled_from(["a", "b"]), st.sampled_from([1, 2, 3, None]))


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(move, min_size=1, max_size=40), st.integers(0, 40), st.sampled_from([3, 1 << 20]))
def test_presence_guard_equals_sequential_model(spark, moves, cut, width):
    rows = [(i, peer, state) for i, (peer, state) in enumerate(moves)]
    stored, candidates = rows[:cut], rows[cut:]
    stored_df = spark.createDataFrame(stored, "id long, peer string, state int")
    cand_df = spark.createDataFrame(candidates, "seq long, peer string, state int")
    got = {r.seq: r.accepted for r in guards.guard_presence_sequence(cand_df, stored_df, width).collect()}
    assert got == _presence_model(stored, candidates)


def _runs_model(rows):
    starts, prev = {}, {}
    for key, o, v in sorted(rows, key=lambda r: (str(r[0]), r[1])):
        if key in prev and prev[key][1] == v:
            starts[o] = starts[prev[key][0]]
        else:
            starts[o] = o
        prev[key] = (o, v)
    return starts


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.sampled_from([True, False, None])), min_size=1, max_size=60),
    st.sampled_from([1, 2, 3, 7, 1 << 20]),
)
def test_run_starts_equal_a_direct_model(spark, values, width):
    from peerlytics.operators.sequence import run_starts

    rows = [(k, i * 3, v) for i, (k, v) in enumerate(values)]
    df = spark.createDataFrame(rows, "k string, o long, v boolean")
    got = {r.o: r.s for r in run_starts(df, ["k"], "o", "v", "s", width=width).collect()}
    assert got == _runs_model(rows)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(event, min_size=2, max_size=30), st.lists(st.integers(1, 29), min_size=1, max_size=3))
def test_alternation_guard_is_the_same_batch_by_batch(spark, events, cuts):
    base = dt.datetime(2024, 1, 1)
    rows = [(i, cid, state, base + dt.timedelta(minutes=m)) for i, (cid, state, m) in enumerate(events)]
    schema = "seq long, check_id long, state string, time timestamp_ntz"
    whole = {r.seq: r.accepted for r in guards.guard_event_sequence(spark.createDataFrame(rows, schema)).collect()}
    stored, got = [], {}
    bounds = sorted(set(c for c in cuts if c < len(rows))) + [len(rows)]
    start = 0
    for end in bounds:
        batch = spark.createDataFrame(rows[start:end], schema)
        history = spark.createDataFrame(stored, "id long, check_id long, state string, time timestamp_ntz") if stored else None
        for r in guards.guard_event_sequence(batch, history, 3).collect():
            got[r.seq] = r.accepted
            if r.accepted:
                stored.append((r.seq, r.check_id, r.state, r.time))
        start = end
    assert got == whole


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(move, min_size=2, max_size=30), st.lists(st.integers(1, 29), min_size=1, max_size=3))
def test_presence_guard_is_the_same_batch_by_batch(spark, moves, cuts):
    rows = [(i, peer, state) for i, (peer, state) in enumerate(moves)]
    schema = "seq long, peer string, state int"
    whole = {r.seq: r.accepted for r in guards.guard_presence_sequence(spark.createDataFrame(rows, schema)).collect()}
    stored, got = [], {}
    bounds = sorted(set(c for c in cuts if c < len(rows))) + [len(rows)]
    start = 0
    for end in bounds:
        batch = spark.createDataFrame(rows[start:end], schema)
        history = spark.createDataFrame(stored, "id long, peer string, state int") if stored else None
        for r in guards.guard_presence_sequence(batch, history, 2).collect():
            got[r.seq] = r.accepted
            if r.accepted:
                stored.append((r.seq, r.peer, r.state))
        start = end
    assert got == whole
