"""Write jobs: decisions equal reference SQL or a sequential model, appends get fresh ids."""

import datetime as dt
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from peerlytics import jobs
from peerlytics.plans.reference import reference_sql
from peerlytics.schema import STATES
from peerlytics.session import new_run_folder
from peerlytics.sources.store import AppendLog
from peerlytics.sources.tables import read_dataset
from tests.compare import assert_same, rows_of


def _log(spark, folder, job):
    return AppendLog(spark, new_run_folder(spark, job), read_dataset(spark, folder))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_derive_transfers_appends_new_ledger_ids(spark, request, folder):
    data = request.getfixturevalue(folder)
    root = new_run_folder(spark, "test-derive")
    out = jobs.derive_transfers(spark, data, output_root=root)
    n = assert_same(out, data, reference_sql("derive_transfers"))
    log = AppendLog(spark, root, read_dataset(spark, data))
    stored_max = read_dataset(spark, data).transferred_points.agg(F.max("id")).first()[0]
    ids = sorted(r.id for r in log.batch("transferred_points", 1).select("id").collect())
    assert ids == list(range(stored_max + 1, stored_max + 1 + n))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_ledger_drift_matches_sql(spark, request, folder):
    data = request.getfixturevalue(folder)
    assert_same(jobs.ledger_drift(spark, data), data, reference_sql("ledger_drift"))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_award_xp_matches_sql_and_appends_accepted(spark, request, folder):
    data = request.getfixturevalue(folder)
    root = new_run_folder(spark, "test-award")
    out = jobs.award_xp(spark, data, output_root=root)
    assert_same(out, data, reference_sql("award_xp"))
    log = AppendLog(spark, root, read_dataset(spark, data))
    written = rows_of(log.batch("xp", 1).select("seq", "check_id", "xp_amount"))
    assert written == rows_of(out.where("accepted").select("seq", "check_id", "xp_amount"))


def test_award_batch_rerun_is_idempotent(spark, tiny):
    log = _log(spark, tiny, "test-award-rerun")
    awards = read_dataset(spark, tiny).xp.sparkSession.read.parquet(f"{tiny}/xp_awards.parquet")
    from peerlytics.plans.writes import apply_awards

    first = rows_of(apply_awards(log, awards, 7))
    again = rows_of(apply_awards(log, awards, 7))
    assert first == again
    assert log.batch("xp", 7).count() == sum(1 for k in first.elements() if k[3])


def _model_register(folder, as_of):
    """A direct sequential model of review commands, recomputing every lookup naively."""
    con = duckdb.connect()

    def q(sql):
        return con.execute(sql).fetchall()

    checks = [dict(id=r[0], peer=r[1], task=r[2], date=r[3]) for r in q(f"SELECT DISTINCT * FROM '{folder}/checks.parquet'")]
    p2p = [dict(id=r[0], check_id=r[1], state=r[3], time=r[4]) for r in q(f"SELECT DISTINCT * FROM '{folder}/p2p.parquet'")]
    verter = [dict(id=r[0], check_id=r[1], state=r[2], time=r[3]) for r in q(f"SELECT DISTINCT * FROM '{folder}/verter.parquet'")]
    parent = dict(q(f"SELECT title, parent_task FROM '{folder}/tasks.parquet'"))
    commands = q(f"SELECT seq, checkee, checker, task, state, time FROM '{folder}/review_commands.parquet' ORDER BY seq")
    by_peer = defaultdict(list)
    for c in checks:
        by_peer[c["peer"]].append(c)
    reviews, grades = defaultdict(list), defaultdict(list)
    for e in p2p:
        reviews[e["check_id"]].append(e)
    for e in verter:
        grades[e["check_id"]].append(e)
    next_check = max(c["id"] for c in checks) + 1
    next_p2p = max(e["id"] for e in p2p) + 1

    def latest(events):
        valid = [e for e in events if e["state"] in STATES]
        return max(valid, key=lambda e: (e["time"], e["id"]))["state"] if valid else None

    def latest_attempt(peer, task):
        rows = [c for c in by_peer[peer] if c["task"] == task and c["date"] is not None]
        return max(rows, key=lambda c: (c["date"], c["id"]))["id"] if rows else None

    def completed(peer, task):
        target = latest_attempt(peer, task)
        if target is None:
            return False
        return latest(reviews[target]) == "Success" and latest(grades[target]) in (None, "Success")

    out = {}
    for seq, checkee, checker, task, state, time in commands:
        at = dt.datetime.combine(as_of, dt.time.fromisoformat(time))
        if state not in STATES:
            out[seq] = (False, None)
        elif state == "Start":
            p = parent.get(task)
            if p is not None and not completed(checkee, p):
                out[seq] = (False, None)
                continue
            row = dict(id=next_check, peer=checkee, task=task, date=as_of)
            checks.append(row)
            by_peer[checkee].append(row)
            reviews[next_check].append(dict(id=next_p2p, check_id=next_check, state="Start", time=at))
            out[seq] = (True, next_check)
            next_check += 1
            next_p2p += 1
        else:
            target = latest_attempt(checkee, task)
            if target is None or latest(reviews[target]) != "Start":
                out[seq] = (False, None)
                continue
            reviews[target].append(dict(id=next_p2p, check_id=target, state=state, time=at))
            next_p2p += 1
            out[seq] = (True, target)
    return out


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_register_reviews_equals_sequential_model(spark, request, folder):
    data = request.getfixturevalue(folder)
    got = {
        r.seq: (r.accepted, r.check_id, r.reason is None)
        for r in jobs.register_reviews(spark, data, as_of=jobs.AS_OF).collect()
    }
    want = _model_register(data, jobs.AS_OF)
    assert {k: (a, c, a) for k, (a, c) in want.items()} == got


def test_register_reviews_sees_earlier_commands_and_old_dates(spark, tiny):
    # Made-up day of commands for one peer: a start of the parent, its pass, then the child.
    ds = read_dataset(spark, tiny)
    cmds = spark.createDataFrame(
        [
            (1, "newbie", "rev", "C2_shell_basics", "Start", "09:00:00"),
            (2, "newbie", "rev", "C3_string_lib", "Start", "09:30:00"),
            (3, "newbie", "rev", "C2_shell_basics", "Success", "10:00:00"),
            (4, "newbie", "rev", "C3_string_lib", "Start", "10:30:00"),
            (5, "newbie", "rev", "C3_string_lib", "Failure", "11:00:00"),
            (6, "newbie", "rev", "C3_string_lib", "Failure", "11:30:00"),
            (7, "newbie", "rev", "C3_string_lib", "success", "12:00:00"),
        ],
        "seq long, checkee string, checker string, task string, state string, time string",
    )
    from peerlytics.plans.writes import apply_review_commands

    log = AppendLog(spark, new_run_folder(spark, "test-reviews"), ds)
    got = {r.seq: r.accepted for r in apply_review_commands(log, cmds, dt.date(2025, 9, 1), 1).collect()}
    assert got == {1: True, 2: False, 3: True, 4: True, 5: True, 6: False, 7: False}
    assert log.batch("checks", 1).count() == 2
    assert log.batch("p2p", 1).count() == 4
    assert log.batch("transferred_points", 1).count() == 2


def test_batches_without_rows_and_mixed_batch_ids(spark, tiny):
    from peerlytics.plans.writes import apply_attempts, apply_awards, apply_review_commands

    log = _log(spark, tiny, "test-empty-batches")
    awards = spark.read.parquet(f"{tiny}/xp_awards.parquet")
    assert apply_awards(log, awards.limit(0), 1).count() == 0
    commands = spark.read.parquet(f"{tiny}/review_commands.parquet")
    # A verdict for an attempt that nobody started: the first batch has nothing but a reject.
    lone = commands.limit(1).withColumns({"checkee": F.lit("nobody"), "state": F.lit("Success")})
    rejected = apply_review_commands(log, lone, dt.date(2025, 9, 1), "stream-0").collect()
    assert [r.accepted for r in rejected] == [False] and rejected[0].reason
    assert log.batch("checks", "stream-0").count() == 0
    before = log.table("checks").count()

    peer = log.base.peers.where("nickname IS NOT NULL").first().nickname
    task = log.base.tasks.where("parent_task IS NULL").first().title
    new = spark.createDataFrame([(5, peer, task, dt.date(2025, 9, 2))], "seq long, peer string, task string, date date")
    largest = log.base.checks.agg(F.max("id")).first()[0]
    after = apply_attempts(log, new, 2)
    assert after.count() == before + 1
    assert [tuple(r) for r in after.where(F.col("id") > largest).select("id", "peer", "task").collect()] == [(largest + 1, peer, task)]
