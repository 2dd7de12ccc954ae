"""Answers from stored summaries stay within their bounds of exact ones, however the summaries are merged."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from peerlytics import jobs
from peerlytics.plans import community, summaries
from peerlytics.schema import STATES
from peerlytics.sources.tables import read_table


def plain_reviews(p2p):
    """(day, microseconds) of each review, by walking through every attempt's log."""
    logs, found = {}, []
    for r in {tuple(r) for r in p2p.select("check_id", "time", "id", "state").collect() if r.state in STATES}:
        logs.setdefault(r[0], []).append(r[1:])
    for log in logs.values():
        log.sort()
        for (start, _, a), (end, _, b) in zip(log, log[1:]):
            if a == "Start" and b != "Start":
                found.append((end.date(), (end - start) // dt.timedelta(microseconds=1)))
    return found


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_review_times(spark, request, folder):
    data = request.getfixturevalue(folder)
    exact = plain_reviews(read_table(spark, data, "p2p"))
    periods = [*jobs.PERIODS, jobs.PERIODS[0], (dt.date(2024, 2, 1), dt.date(2024, 1, 1))]
    found = jobs.review_time_quantiles(spark, data, periods).collect()
    assert len(found) == len(set(periods))
    for r in found:
        times = np.array([us for day, us in exact if r.first_day <= day <= r.last_day])
        assert r.reviews == len(times) and (r.median_us is None) == (r.p95_us is None) == (not len(times))
        if len(times):
            assert (times <= r.median_us).mean() >= 0.48 and (times >= r.median_us).mean() >= 0.48
            assert (times <= r.p95_us).mean() >= 0.93 and (times >= r.p95_us).mean() >= 0.03


def test_reach_counts_each_peer_once_per_total(spark, sf001):
    checks = read_table(spark, sf001, "checks")
    early, late = checks.where("date < '2024-07-15'"), checks.where("date >= '2024-07-15'")
    blocks = ["C", "CPP", "DO", "C", "ZZ", ""]
    summed = summaries.monthly_reach(early, blocks).unionByName(summaries.monthly_reach(late, blocks))
    exact = {}
    for r in checks.where("peer IS NOT NULL AND task IS NOT NULL AND date IS NOT NULL").distinct().collect():
        for block in {None, *(b for b in blocks if r.task.startswith(b))}:
            for month in (None, r.date.replace(day=1)):
                exact.setdefault((block, month), set()).add(r.peer)
    found = {(r.block, r.month): r.peers for r in summaries.reach_by_block_and_month(summed).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[k] - len(p)) <= max(1, 0.05 * len(p)) for k, p in exact.items())


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_reviewer_rank_solves_its_equations(spark, request, folder):
    data = request.getfixturevalue(folder)
    p2p, checks = read_table(spark, data, "p2p"), read_table(spark, data, "checks")
    attempts = {}
    for r in checks.where("peer IS NOT NULL").collect():
        attempts.setdefault(r.id, set()).add(r.peer)
    links = {(r.checking_peer, b) for r in p2p.where("state = 'Success' AND checking_peer IS NOT NULL").collect()
             for b in attempts.get(r.check_id, ()) if b != r.checking_peer}
    names = sorted({x for link in links for x in link})
    place = {x: i for i, x in enumerate(names)}
    gives = np.zeros((len(names), len(names)))
    for a, b in links:
        gives[place[b], place[a]] = 1
    totals = gives.sum(axis=0)
    gives = np.where(totals > 0, gives / np.maximum(totals, 1), 1 / len(names))
    exact = np.linalg.solve(np.eye(len(names)) - 0.85 * gives, np.full(len(names), 0.15 / len(names)))
    found = {r.peer: r.score for r in community.reviewer_rank(p2p, checks).collect()}
    assert found.keys() == set(names)
    assert max(abs(found[x] / exact[i] - 1) for x, i in place.items()) < 1e-3
    assert community.reviewer_rank(p2p.limit(0), checks).count() == 0


def test_task_chains_end(spark):
    # Made-up tasks: a loop, a task that requires itself, and a chain that leaves the catalogue.
    rows = [("a", "b"), ("b", "a"), ("s", "s"), ("x3", "x2"), ("x2", "x1"), ("x1", "gone"), ("root", None)]
    tasks = spark.createDataFrame([(t, p, 1) for t, p in rows], "title string, parent_task string, max_xp int")
    found = {(r.task, r.required): r.steps for r in community.prerequisites(tasks).collect()}
    assert found == {
        ("a", "b"): 1, ("a", "a"): 2, ("b", "a"): 1, ("b", "b"): 2, ("s", "s"): 1, ("x3", "x2"): 1, ("x3", "x1"): 2,
        ("x3", "gone"): 3, ("x2", "x1"): 1, ("x2", "gone"): 2, ("x1", "gone"): 1,
    }


def test_direct_prerequisites_are_those_of_the_audit(spark, odd):
    direct = jobs.task_ancestry(spark, odd).where("steps = 1").select(F.col("check_id").alias("id")).distinct()
    audited = jobs.audit_prerequisites(spark, odd)
    assert {r.id for r in direct.collect()} == {r[0] for r in audited.collect()}
