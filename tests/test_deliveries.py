"""Refills keep the largest valid set of rows; deliveries append only what every rule lets pass."""

import datetime as dt
from collections import Counter

import pytest
from peerlytics.plans.deliveries import _judge, append_delivery, refill
from peerlytics.schema import KEYS, LABELLED, REFERENCES, REQUIRED, SCHEMAS, STATES, TABLES
from peerlytics.session import new_run_folder
from peerlytics.sources.store import AppendLog
from peerlytics.sources.tables import Dataset, read_dataset
from tests.compare import shuffles


def _refused_by_hand(ds):
    """Refused first-column values, found by dropping invalid rows until nothing changes."""
    rows = {t: [r.asDict() for r in ds.table(t).distinct().collect()] for t in TABLES}
    refused = set()

    def drop(table, bad):
        refused.update((table, str(next(iter(r.values())))) for r in rows[table] if bad(r))
        before, rows[table] = len(rows[table]), [r for r in rows[table] if not bad(r)]
        return len(rows[table]) != before

    held = {(t, k): Counter(r[k] for r in rows[t]) for t in TABLES for k in KEYS[t]}
    for t in TABLES:
        drop(t, lambda r: any(r[c] is None for c in REQUIRED[t])
             or (t in LABELLED and r["state"] not in STATES)
             or any(held[t, k][r[k]] > 1 for k in KEYS[t]))
    changed = True
    while changed:
        changed = False
        for t, c, parent, pc in REFERENCES:
            known = {r[pc] for r in rows[parent]}
            changed |= drop(t, lambda r: r[c] is not None and r[c] not in known)
    return refused, {t: len(rows[t]) for t in TABLES}


DAY = dt.date(2024, 5, 6)


def _at(hour):
    return dt.datetime(2024, 5, 6, hour)


@pytest.fixture(scope="module")
def small(spark):
    """A school invented for this test: one finished attempt at T1, and T2 that builds on it."""
    rows = {
        "peers": [("ann", None), ("bo", None)],
        "tasks": [("T1", None, 100), ("T2", "T1", 200)],
        "checks": [(1, "ann", "T1", DAY)],
        "p2p": [(1, 1, "bo", "Start", _at(9)), (2, 1, "bo", "Success", _at(10))],
        "transferred_points": [(1, "bo", "ann", 1)],
        "time_tracking": [(1, "ann", DAY, "08:00:00", 1)],
    }
    return Dataset(**{t: spark.createDataFrame(rows.get(t, []), SCHEMAS[t]) for t in TABLES})


def test_delivery_passes_constraints_and_insert_rules(spark, small):
    rows = {
        "peers": [("cy", None), ("dee", None), ("dee", DAY)],
        "tasks": [("T3", "T4", 10), ("T4", "T2", 10), ("T5", "T6", 10), ("T6", "none", 10)],
        "friends": [(1, "ann", "cy"), (2, "ann", "dee")],
        "checks": [(2, "ann", "T2", DAY), (3, "bo", "T2", DAY), (4, "cy", "T1", DAY), (5, "cy", None, DAY)],
        "p2p": [(3, 2, "cy", "Start", _at(11)), (4, 2, "cy", "Start", _at(12)), (5, 2, "cy", "Success", _at(13)),
                (6, 3, "cy", "Start", _at(11)), (7, 4, "bo", "success", _at(11))],
        "xp": [(1, 2, 500), (2, 2, 150), (3, 2, 160), (4, 1, 90), (5, 4, 10)],
        "time_tracking": [(2, "ann", DAY, "09:00:00", 1), (3, "ann", DAY, "10:00:00", 2), (4, "cy", DAY, "10:00:00", 2)],
    }
    delivery = {t: spark.createDataFrame(r, SCHEMAS[t]) for t, r in rows.items()}
    log = AppendLog(spark, new_run_folder(spark, "test-delivery"), small)
    for _ in range(2):  # the same batch again replaces itself
        out = append_delivery(log, delivery, 1).collect()
        assert all(r.appended == (r.reason is None) for r in out)
        assert {(r.table_name, r.row_key) for r in out if r.appended} == {
            ("peers", "cy"), ("tasks", "T3"), ("tasks", "T4"), ("friends", "1"), ("checks", "2"), ("checks", "4"),
            ("p2p", "3"), ("p2p", "5"), ("xp", "2"), ("xp", "4"), ("time_tracking", "3"), ("time_tracking", "4"),
        }
        assert len(out) == sum(len({x[0] for x in r}) for r in rows.values())
        assert sorted(map(tuple, log.table("transferred_points").collect())) == [(1, "bo", "ann", 1), (2, "cy", "ann", 1)]
        assert log.table("checks").count() == 3


def test_constraints_take_one_shuffle_of_the_rows(spark, odd):
    ds = read_dataset(spark, odd)
    assert shuffles(_judge("p2p", ds.p2p, ds, KEYS["p2p"])) == 1
