"""A small course worked through by hand: four peers, eight attempts and what each report says of them.

Every row is made up for this test. Among the attempts are a failed review, a pass that the grader
turns down, a grader run without an end, a review without an end, and a retry that succeeds.
"""

import datetime as dt

import pytest

from peerlytics.plans import guards, reports, state
from peerlytics.schema import SCHEMAS
from peerlytics.sources.tables import Dataset


def april(day, hour=0, minute=0):
    return dt.datetime(2031, 4, day, hour, minute)


#: Attempt, peer, task, day in April; reviewer and verdict; what the grader said, event by event; XP.
ATTEMPTS = [
    (11, "mira", "GEO1_maps", 3, "tove", "Success", ["Start", "Success"], 96),
    (12, "tove", "GEO1_maps", 3, "mira", "Failure", [], None),
    (13, "mira", "GEO2_routes", 7, "igor", "Success", [], 150),
    (14, "tove", "GEO1_maps", 9, "zara", "Success", ["Start", "Failure"], 100),
    (15, "igor", "ART1_ink", 9, "mira", "Success", [], 90),
    (16, "igor", "ART2_oil", 15, "tove", None, [], None),
    (17, "zara", "GEO1_maps", 15, "igor", "Success", ["Start"], None),
    (18, "tove", "GEO1_maps", 20, "zara", "Success", ["Start", "Success"], 120),
]


@pytest.fixture(scope="module")
def course(spark):
    reviews, grades = [], []
    for check, _, _, day, reviewer, verdict, graded, _ in ATTEMPTS:
        events = [s for s in ("Start", verdict) if s]
        reviews += [(10 * check + i, check, reviewer, s, april(day, 9, 20 * i)) for i, s in enumerate(events)]
        grades += [(10 * check + i, check, s, april(day, 11, 5 * i)) for i, s in enumerate(graded)]
    points = [(i, reviewer, peer, 1) for i, (_, peer, _, _, reviewer, *_) in enumerate(ATTEMPTS)]
    rows = {
        "peers": [("mira", dt.date(1999, 3, 14)), ("tove", dt.date(2000, 7, 2)), ("igor", dt.date(1998, 12, 25)), ("zara", dt.date(2002, 7, 19))],
        "tasks": [("GEO1_maps", None, 120), ("GEO2_routes", "GEO1_maps", 200), ("ART1_ink", None, 90), ("ART2_oil", "ART1_ink", 150), ("MUS1_beat", None, 75)],
        "checks": [(check, peer, task, april(day).date()) for check, peer, task, day, *_ in ATTEMPTS],
        "p2p": reviews,
        "verter": grades,
        "transferred_points": [*points, (70, "igor", "tove", 2)],
        "friends": [(5, "mira", "zara")],
        "recommendations": [(6, "tove", "igor")],
        "xp": [(3 * check, check, xp) for check, *_, xp in ATTEMPTS if xp],
        "time_tracking": [
            (1, "mira", dt.date(2031, 4, 3), "08:20:00", 1), (2, "mira", dt.date(2031, 4, 3), "17:05:00", 2),
            (3, "tove", dt.date(2031, 4, 3), "13:00:00", 1), (4, "igor", dt.date(2031, 4, 4), "07:10:00", 1),
            (5, "igor", dt.date(2031, 4, 5), "07:10:01", 2), (6, "tove", dt.date(2031, 4, 4), "12:59:59", 2),
            (7, "zara", dt.date(2031, 7, 1), "09:00:00", 1), (8, "tove", dt.date(2031, 7, 2), "14:00:00", 1),
        ],
    }
    return Dataset(**{name: spark.createDataFrame(r, SCHEMAS[name]) for name, r in rows.items()})


def values(df, column):
    return sorted(r[column] for r in df.collect())


def accepted(df):
    return {r.seq: r.accepted for r in df.collect()}


def test_an_attempt_needs_its_review_and_any_grader_run_to_pass(course):
    done = state.check_completion(course.checks, course.p2p, course.verter).where("completed")
    assert values(done, "check_id") == [11, 13, 15, 18]


def test_balances(course):
    pairs = {(r.peer1, r.peer2): r.points_amount for r in reports.pair_balances(course.transferred_points).collect()}
    owed = {("zara", "tove"): 2, ("igor", "tove"): 1, ("igor", "zara"): 1, ("mira", "tove"): 0, ("mira", "igor"): 0}
    assert pairs == owed | {(b, a): -n for (a, b), n in owed.items()}
    peers = {r.peer: r.points_change for r in reports.peer_balances(course.transferred_points).collect()}
    assert peers == {"igor": 2, "zara": 1, "mira": 0, "tove": -3}


def test_a_second_over_a_day_is_a_long_stay(course):
    assert values(reports.long_stays(course.time_tracking, dt.date(2031, 4, 4)), "peer") == ["igor"]
    assert reports.long_stays(course.time_tracking, dt.date(2031, 4, 3)).count() == 0


def test_blocks(course):
    logs = (course.checks, course.p2p, course.verter)
    assert values(reports.block_finishers(course.tasks, *logs, "GEO"), "peer") == ["mira"]
    assert reports.block_finishers(course.tasks, *logs, "ART").count() == 0
    assert tuple(reports.block_overlap(course.peers, course.checks, "GEO", "ART").first()) == (75, 25, 0, 0)
    assert tuple(reports.block_overlap(course.peers, course.checks, "GEO", "MUS").first()) == (75, 0, 0, 25)
    assert values(reports.completed_two_not_third(course.peers, *logs, "GEO1_maps", "GEO2_routes", "ART1_ink"), "peer") == ["mira"]


def test_streaks_need_four_fifths_of_the_xp(course):
    logs = (course.checks, course.p2p, course.xp, course.tasks)
    assert values(reports.streak_days(*logs, 1), "day") == [april(d).date() for d in (3, 9, 20)]
    assert values(reports.streak_days(*logs, 2), "day") == [april(9).date()]
    assert reports.streak_days(*logs, 3).count() == 0


def test_arrivals(course):
    assert values(reports.early_arrivals(course.time_tracking, "09:30:00", 1), "peer") == ["igor", "mira", "zara"]
    assert reports.early_arrivals(course.time_tracking, "09:30:00", 2).count() == 0
    months = {r.month.strip(): r.early_entries for r in reports.birth_month_early_share(course.time_tracking, course.peers).collect()}
    assert months == {"July": 50}


def test_insert_rules(spark, course):
    logs = (course.p2p, course.verter)
    day = april(28).date()
    attempts = [(1, "zara", "GEO2_routes", day), (2, "tove", "GEO2_routes", day), (3, "igor", "GEO1_maps", day), (4, "mira", "ART2_oil", day)]
    attempts = spark.createDataFrame(attempts, "seq long, peer string, task string, date date")
    assert accepted(guards.guard_prerequisite(attempts, course.checks, course.tasks, *logs)) == {1: False, 2: True, 3: True, 4: False}
    awards = spark.createDataFrame([(1, 11, 120), (2, 11, 121), (3, 16, 1), (4, 99, 1)], "seq long, check_id long, xp_amount int")
    assert accepted(guards.guard_xp(awards, course.checks, *logs, course.tasks)) == {1: True, 2: False, 3: False, 4: False}
    events = [(901, 16, "Success", april(28, 8)), (902, 16, "Success", april(28, 9)), (903, 11, "Failure", april(28, 8)), (904, 11, "Start", april(28, 9))]
    events = spark.createDataFrame(events, "seq long, check_id long, state string, time timestamp_ntz")
    assert accepted(guards.guard_event_sequence(events, course.p2p)) == {901: True, 902: False, 903: False, 904: True}
    moves = spark.createDataFrame([(31, "mira", 2), (32, "mira", 1), (33, "mira", 1)], "seq long, peer string, state int")
    assert accepted(guards.guard_presence_sequence(moves, course.time_tracking)) == {31: False, 32: True, 33: False}
