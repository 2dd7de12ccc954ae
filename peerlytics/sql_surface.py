"""The school's data as a Spark SQL surface.

:func:`register` makes the ten tables, the derived state and the
argument-free reports available as temporary views, and the parameterised
reports as SQL table functions, so reports compose with other SQL:

    SELECT s.peer FROM long_stays(DATE'2024-10-12') s JOIN peer_balances b USING (peer)

The views are the DataFrame plans of :mod:`peerlytics.plans`; the table
functions are thin SQL over those views, so both APIs give the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from peerlytics.plans import reports, state
from peerlytics.sources.tables import Dataset

_FUNCTIONS = [
    """
    CREATE OR REPLACE TEMPORARY FUNCTION long_stays(day DATE)
    RETURNS TABLE (peer STRING, id BIGINT)
    RETURN SELECT peer, id FROM visits WHERE date = day AND duration_us > 86400000000
    """,
    """
    CREATE OR REPLACE TEMPORARY FUNCTION streak_days(n INT)
    RETURNS TABLE (day DATE)
    RETURN SELECT day FROM daily_best_streak WHERE max_success_count >= n
    """,
    """
    CREATE OR REPLACE TEMPORARY FUNCTION early_arrivals(t STRING, n INT)
    RETURNS TABLE (peer STRING)
    RETURN SELECT peer FROM (
        SELECT peer, count(*) AS entries
        FROM (SELECT DISTINCT id, peer, date, time, state FROM time_tracking WHERE state = 1 AND time < t)
        GROUP BY peer)
      WHERE entries >= n
    """,
    # An aggregate cannot mix a parameter with a column: the flag is projected first.
    """
    CREATE OR REPLACE TEMPORARY FUNCTION block_starters(block STRING)
    RETURNS TABLE (peer STRING, started BOOLEAN)
    RETURN SELECT peer, bool_or(flag) AS started FROM (
        SELECT peer, coalesce(startswith(task, block), false) AS flag FROM checks WHERE peer IS NOT NULL)
      GROUP BY peer
    """,
    """
    CREATE OR REPLACE TEMPORARY FUNCTION block_final_task(block STRING)
    RETURNS TABLE (block STRING, title STRING)
    RETURN WITH members AS (
        SELECT title, parent_task, block AS prefix FROM tasks WHERE startswith(title, block))
      SELECT prefix AS block, title FROM (
        SELECT first(prefix) AS prefix, max(title) AS title FROM members
        WHERE title NOT IN (SELECT parent_task FROM members WHERE parent_task IS NOT NULL))
      WHERE title IS NOT NULL
    """,
    """
    CREATE OR REPLACE TEMPORARY FUNCTION block_finishers(block STRING)
    RETURNS TABLE (peer STRING)
    RETURN SELECT DISTINCT tc.peer FROM task_completion tc
      JOIN block_final_task(block) f ON tc.task = f.title
      WHERE tc.completed
    """,
    """
    CREATE OR REPLACE TEMPORARY FUNCTION block_overlap(block1 STRING, block2 STRING)
    RETURNS TABLE (started_block1 INT, started_block2 INT, started_both_blocks INT, didnt_start_any_block INT)
    RETURN SELECT
        CAST(count_if(s1) * 100 div nullif(count(*), 0) AS INT),
        CAST(count_if(s2) * 100 div nullif(count(*), 0) AS INT),
        CAST(count_if(s1 AND s2) * 100 div nullif(count(*), 0) AS INT),
        CAST(count_if(NOT s1 AND NOT s2) * 100 div nullif(count(*), 0) AS INT)
      FROM (
        SELECT r.peer, coalesce(a.started, false) AS s1, coalesce(b.started, false) AS s2
        FROM (SELECT DISTINCT nickname AS peer FROM peers WHERE nickname IS NOT NULL) r
        LEFT JOIN block_starters(block1) a ON a.peer = r.peer
        LEFT JOIN block_starters(block2) b ON b.peer = r.peer)
    """,
    """
    CREATE OR REPLACE TEMPORARY FUNCTION completed_two_not_third(task1 STRING, task2 STRING, task3 STRING)
    RETURNS TABLE (peer STRING)
    RETURN SELECT peer FROM (
        SELECT peer,
               bool_or(is1) AS d1, bool_or(is2) AS d2, bool_or(is3) AS d3
        FROM (SELECT peer, task = task1 AS is1, task = task2 AS is2, task = task3 AS is3
              FROM task_completion WHERE completed)
        GROUP BY peer)
      WHERE d1 AND d2 AND NOT d3 AND peer IN (SELECT nickname FROM peers)
    """,
]


def register(spark: SparkSession, ds: Dataset) -> list[str]:
    """Register tables, derived state, reports and report functions; returns the view names.

    Views are plans: registering runs no job, and each query reads the tables anew.
    """
    views = dict(ds.items())
    outcomes = state.check_outcomes(ds.checks, ds.p2p, ds.xp, ds.tasks)
    runs = state.outcome_runs_of(outcomes)
    views.update(
        {
            "latest_review_status": state.latest_review_status(ds.p2p),
            "latest_grader_status": state.latest_grader_status(ds.verter),
            "check_completion": state.check_completion(ds.checks, ds.p2p, ds.verter),
            "latest_attempt": state.latest_attempt(ds.checks),
            "task_completion": state.task_completion(ds.checks, ds.p2p, ds.verter),
            "visits": state.visits(ds.time_tracking),
            "check_outcomes": outcomes,
            "latest_award": state.latest_award(ds.xp),
            "outcome_runs": runs,
            "daily_best_streak": state.best_streaks(runs),
            "attempt_status": state.attempt_status(ds.checks, ds.p2p, ds.verter, ds.xp, ds.tasks),
            "long_stays_all_days": state.long_stays_all_days(ds.time_tracking),
            "pair_balances": reports.pair_balances(ds.transferred_points),
            "peer_balances": reports.peer_balances(ds.transferred_points),
            "birth_month_early_share": reports.birth_month_early_share(ds.time_tracking, ds.peers),
        }
    )
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    for statement in _FUNCTIONS:
        spark.sql(statement)
    return sorted(views)


_PEER_PROFILE = """
    WITH finished AS (
        SELECT t.peer, count(*) AS tasks, sum(coalesce(a.xp_amount, 0)) AS xp
        FROM task_completion t
        JOIN latest_attempt l ON l.peer = t.peer AND l.task = t.task
        LEFT JOIN latest_award a ON a.check_id = l.check_id
        WHERE t.completed
        GROUP BY t.peer)
    SELECT p.peer,
           coalesce(f.tasks, 0) AS tasks_completed,
           coalesce(f.xp, 0) AS total_xp,
           coalesce(b.points_change, 0) AS points_change,
           d.peer IS NOT NULL AS finished_block,
           e.peer IS NOT NULL AS came_early
    FROM (SELECT DISTINCT nickname AS peer FROM peers WHERE nickname IS NOT NULL) p
    LEFT JOIN finished f ON f.peer = p.peer
    LEFT JOIN peer_balances b ON b.peer = p.peer
    LEFT JOIN block_finishers(:block) d ON d.peer = p.peer
    LEFT JOIN early_arrivals(:t, :n) e ON e.peer = p.peer
"""


def peer_profile(spark: SparkSession, ds: Dataset, block: str, t: str, n: int) -> DataFrame:
    """One row per peer, put together in SQL from the reports.

    Completed tasks and the XP of their latest attempts, the balance of points, whether the
    peer finished ``block`` and whether they came before ``t`` at least ``n`` times.  Peers who
    did nothing have zeros.  The views of :func:`register` stay in the session.
    """
    register(spark, ds)
    return spark.sql(_PEER_PROFILE, {"block": block, "t": t, "n": n})
