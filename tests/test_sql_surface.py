"""Reports called from SQL equal the DataFrame jobs and compose with other queries."""

import pytest

from peerlytics import jobs, sql_surface
from peerlytics.sources.tables import read_dataset
from tests.compare import rows_of


@pytest.fixture(scope="module")
def registered(spark, odd):
    sql_surface.register(spark, read_dataset(spark, odd))
    return odd


CALLS = [
    ("SELECT * FROM long_stays(DATE'2024-10-12')", "long_stays", {}),
    ("SELECT * FROM streak_days(3)", "streak_days", {}),
    ("SELECT * FROM early_arrivals('09:00:00', 50)", "early_arrivals", {}),
    ("SELECT * FROM block_starters('C')", "block_starters", {"block": "C"}),
    ("SELECT * FROM block_final_task('DO')", "block_final_task", {"block": "DO"}),
    ("SELECT * FROM block_finishers('DO')", "block_finishers", {"block": "DO"}),
    ("SELECT * FROM block_overlap('C', 'DO')", "block_overlap", {"block1": "C", "block2": "DO"}),
    (
        "SELECT * FROM completed_two_not_third('C2_shell_basics', 'C3_string_lib', 'DO1_unix_admin')",
        "completed_two_not_third",
        {},
    ),
    ("SELECT * FROM pair_balances", "pair_balances", {}),
    ("SELECT * FROM visits", "visits", {}),
]


@pytest.mark.parametrize("statement,job,params", CALLS)
def test_sql_equals_dataframe_api(spark, registered, statement, job, params):
    assert rows_of(spark.sql(statement)) == rows_of(getattr(jobs, job)(spark, registered, **params))


def test_reports_compose_in_sql(spark, registered):
    composed = spark.sql(
        "SELECT s.peer, b.points_change FROM long_stays(DATE'2024-10-12') s JOIN peer_balances b USING (peer)"
    )
    assert composed.columns == ["peer", "points_change"]
    composed.collect()
