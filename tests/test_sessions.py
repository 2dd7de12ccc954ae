"""Sessions from a stream equal a walk through the whole log, however the stream is cut."""

import datetime as dt
import random

import pytest

from peerlytics.schema import SCHEMAS
from peerlytics.session import new_run_folder
from peerlytics.sources.tables import read_table
from peerlytics.streaming import sessions
from peerlytics.streaming.runner import read_stream, run


def walk(rows, delay, stay, pause):
    """Sessions and late ids of (id, peer, date, time, state) rows, peer by peer."""
    logs, late, found = {}, set(), []
    for row_id, peer, date, time, state in sorted({tuple(r) for r in rows if r[4] in (1, 2)}):
        logs.setdefault(peer, []).append((dt.datetime.combine(date, dt.time.fromisoformat(time)), row_id, state))
    for peer, log in logs.items():
        high, kept = dt.datetime.min, []
        for event in log:
            if high - event[0] > delay:
                late.add(event[1])
            else:
                kept.append(event)
            high = max(high, event[0])
        before = None
        for at, _, state in sorted(kept):
            if before is None or at - before[0] >= (stay if before[1] == 1 else pause):
                found.append([peer, at, at, 0])
            found[-1][2:] = at, found[-1][3] + 1
            before = at, state
    return sorted(map(tuple, found)), late


def streamed(spark, rows, cuts, delay, stay, pause):
    root = new_run_folder(spark, "test-sessions")
    bounds = [0, *cuts, len(rows)]
    for a, b in zip(bounds, bounds[1:]):
        spark.createDataFrame(rows[a:b], SCHEMAS["time_tracking"]).coalesce(1).write.mode("append").parquet(f"{root}/landing")
        stream = read_stream(spark, f"{root}/landing", "time_tracking", files_per_batch=1)
        run(sessions.start_sessions(stream, f"{root}/out", f"{root}/checkpoint", delay, stay, pause))
    found = sorted(map(tuple, sessions.campus_sessions(spark, f"{root}/out").collect()))
    return found, [r.id for r in sessions.late_events(spark, f"{root}/out").collect()]


def test_made_up_log_with_late_uploads(spark):
    rng = random.Random(12)
    day, rows = dt.datetime(2024, 3, 1, 22), []
    for i in range(1500):
        day += dt.timedelta(seconds=rng.choice([0, 0, 5, 60, 600, 2400]))
        at = day - dt.timedelta(seconds=rng.choice([0, 0, 0, 300, 1500, 3600, 9000]))
        rows.append((i, rng.choice(["a", "a", "a", "b", "c"]), at.date(), at.time().isoformat(), rng.choice([1, 2, 2, 3, None])))
    rows = sorted(rows + rows[::40])
    gaps = dt.timedelta(minutes=60), dt.timedelta(minutes=40), dt.timedelta(minutes=10)
    wanted, late = walk(rows, *gaps)
    assert len(wanted) > 50 and len(late) > 50
    for cuts in ([], [3, 700, 701, 1300]):
        found, aside = streamed(spark, rows, cuts, *gaps)
        assert found == wanted and sorted(aside) == sorted(late)


@pytest.mark.parametrize("folder", ["odd"])
def test_turnstile_log(spark, request, folder):
    rows = sorted((tuple(r) for r in read_table(spark, request.getfixturevalue(folder), "time_tracking").collect()), key=lambda r: r[0])
    gaps = sessions.DELAY, sessions.STAY_GAP, sessions.BREAK_GAP
    wanted, late = walk(rows, *gaps)
    found, aside = streamed(spark, rows, [len(rows) // 3, len(rows) // 2], *gaps)
    assert found == wanted and sorted(aside) == sorted(late)
