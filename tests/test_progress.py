"""Paths and completion periods equal plain walks through the logs."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from peerlytics.plans.progress import completion_history, task_paths
from peerlytics.plans.state import task_completion
from peerlytics.schema import SCHEMAS, STATES
from peerlytics.sources.tables import read_dataset


def plain_paths(ds, min_share):
    done = {(r.peer, r.task) for r in task_completion(ds.checks, ds.p2p, ds.verter).where("completed").collect()}
    latest = {}
    for r in ds.checks.where("date IS NOT NULL").collect():
        if (r.peer, r.task) in done:
            latest[r.peer, r.task] = max(latest.get((r.peer, r.task), (dt.date.min, -1)), (r.date, r.id))
    orders = defaultdict(list)
    for (peer, task), at in latest.items():
        orders[peer].append((at, task))
    counts = Counter()
    for order in orders.values():
        tasks = [task for _, task in sorted(order)]
        counts.update(tuple(tasks[i:j]) for i in range(len(tasks)) for j in range(i + 2, len(tasks) + 1))
    return {p: n for p, n in counts.items() if n >= min_share * len(orders) - 1e-9}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_task_paths(spark, request, folder):
    ds = read_dataset(spark, request.getfixturevalue(folder))
    for share in (0.01, 0.1):
        found = task_paths(ds.checks, ds.p2p, ds.verter, share).collect()
        assert {tuple(r.path): r.peers for r in found} == plain_paths(ds, share)
        assert len({tuple(r.path) for r in found}) == len(found) > 0
    assert task_paths(ds.checks.limit(0), ds.p2p, ds.verter, 0.5).count() == 0


def plain_history(checks, p2p, verter):
    """Tries every midnight and event of each peer and task."""
    logs = {name: defaultdict(list) for name in ("p2p", "verter")}
    for name, rows in (("p2p", p2p), ("verter", verter)):
        for r in rows:
            if r.state in STATES:
                logs[name][r.check_id].append((r.time, r.id, r.state))
    attempts = defaultdict(set)
    for r in checks:
        if r.peer is not None and r.task is not None and r.date is not None:
            attempts[r.peer, r.task].add((r.date, r.id))
    found = set()
    for (peer, task), tries in attempts.items():
        midnights = {dt.datetime.combine(date, dt.time()) for date, _ in tries}
        moments = sorted(midnights | {e[0] for _, i in tries for log in logs.values() for e in log[i]})
        since = None
        for m in moments:
            known = [t for t in tries if t[0] <= m.date()]
            state = lambda log, i: max((e for e in logs[log][i] if e[0] <= m), default=(0, 0, None))[2]
            done = bool(known) and state("p2p", max(known)[1]) == "Success" and state("verter", max(known)[1]) in (None, "Success")
            if done and since is None:
                since = m
            elif not done and since is not None:
                found.add((peer, task, since, m))
                since = None
        if since is not None:
            found.add((peer, task, since, None))
    return found


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_completion_history(spark, request, folder):
    ds = read_dataset(spark, request.getfixturevalue(folder))
    rows = completion_history(ds.checks, ds.p2p, ds.verter).collect()
    found = {tuple(r) for r in rows}
    assert len(found) == len(rows) and found == plain_history(ds.checks.collect(), ds.p2p.collect(), ds.verter.collect())
    now = {(r.peer, r.task) for r in task_completion(ds.checks, ds.p2p, ds.verter).where("completed").collect()}
    assert {(p, t) for p, t, _, end in found if end is None} == now


def test_history_of_retries_and_regraded_attempts(spark):
    rng = random.Random(8)  # a made-up log of one week with many retries, equal times and back-dated events
    day, at = (lambda: dt.date(2024, 5, rng.randint(1, 7))), (lambda: dt.datetime(2024, 5, rng.randint(1, 8), rng.choice([0, 9, 9, 18])))
    state = lambda: rng.choice([*STATES, "Success", "Success", None])
    checks = [(i, rng.choice("ab"), rng.choice("xyz"), day()) for i in range(60)]
    p2p = [(i, rng.randrange(60), "r", state(), at()) for i in range(260)]
    verter = [(i, rng.randrange(0, 60, 3), state(), at()) for i in range(60)]
    tables = [spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in (("checks", checks), ("p2p", p2p), ("verter", verter))]
    found = {tuple(r) for r in completion_history(*tables).collect()}
    assert found == plain_history(*(t.collect() for t in tables)) and len(found) > 8
