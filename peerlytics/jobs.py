"""Ready-to-run jobs: each takes a session and the folder of the school tables.

A job reads the Parquet tables it needs from ``data_dir``, applies one plan
from :mod:`peerlytics.plans` with the given parameters and returns the lazy
result.  The defaults below are sensible report parameters for the school's
catalogue; pass your own to ask other questions.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlytics import sql_surface
from peerlytics.plans import community, constraints, deliveries, guards, occupancy, progress, repairs, reports, state, summaries, writes
from peerlytics.session import new_run_folder
from peerlytics.sources import csv
from peerlytics.sources.store import AppendLog
from peerlytics.sources.tables import read_dataset, read_table

# Default report parameters.
BLOCK = "DO"
BLOCK1 = "C"
BLOCK2 = "DO"
BLOCKS = ("C", "CPP", "DO", "D", "A", "SQL", "ML", "EX", "ZZ", "C")
TASK1 = "C2_shell_basics"
TASK2 = "C3_string_lib"
TASK3 = "DO1_unix_admin"
STREAK_N = 3
EARLY_TIME = "09:00:00"
EARLY_N = 50
LONG_STAY_DAY = dt.date(2024, 10, 12)
MIN_SHARE = 0.02
PERIODS = (
    (dt.date(2023, 9, 1), dt.date(2025, 8, 31)),
    (dt.date(2024, 1, 1), dt.date(2024, 12, 31)),
    *[(dt.date(2024, m, 1), dt.date(2024, m + 1, 1) - dt.timedelta(days=1)) for m in range(1, 7)],
    (dt.date(2024, 10, 12), dt.date(2024, 10, 12)),
    (dt.date(2019, 1, 1), dt.date(2019, 12, 31)),
)


# --- derived state -----------------------------------------------------------

def latest_review_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return state.latest_review_status(read_table(spark, data_dir, "p2p"))


def latest_grader_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return state.latest_grader_status(read_table(spark, data_dir, "verter"))


def check_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    ds = read_dataset(spark, data_dir)
    return state.check_completion(ds.checks, ds.p2p, ds.verter)


def latest_attempt(spark: SparkSession, data_dir: str) -> DataFrame:
    return state.latest_attempt(read_table(spark, data_dir, "checks"))


def task_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    ds = read_dataset(spark, data_dir)
    return state.task_completion(ds.checks, ds.p2p, ds.verter)


def block_starters(spark: SparkSession, data_dir: str, block: str = BLOCK1) -> DataFrame:
    return state.block_starters(read_table(spark, data_dir, "checks"), block)


def block_final_task(spark: SparkSession, data_dir: str, block: str = BLOCK) -> DataFrame:
    return state.block_final_task(read_table(spark, data_dir, "tasks"), block)


def visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return state.visits(read_table(spark, data_dir, "time_tracking"))


def check_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    ds = read_dataset(spark, data_dir)
    return state.check_outcomes(ds.checks, ds.p2p, ds.xp, ds.tasks)


def outcome_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    ds = read_dataset(spark, data_dir)
    return state.outcome_runs(ds.checks, ds.p2p, ds.xp, ds.tasks)


def daily_best_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    ds = read_dataset(spark, data_dir)
    return state.daily_best_streak(ds.checks, ds.p2p, ds.xp, ds.tasks)


def attempt_status(spark: SparkSession, data_dir: str) -> DataFrame:
    ds = read_dataset(spark, data_dir)
    return state.attempt_status(ds.checks, ds.p2p, ds.verter, ds.xp, ds.tasks)


def long_stays_all_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return state.long_stays_all_days(read_table(spark, data_dir, "time_tracking"))


# --- reports -----------------------------------------------------------------

def pair_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.pair_balances(read_table(spark, data_dir, "transferred_points"))


def peer_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.peer_balances(read_table(spark, data_dir, "transferred_points"))


def long_stays(spark: SparkSession, data_dir: str, day: dt.date = LONG_STAY_DAY) -> DataFrame:
    return reports.long_stays(read_table(spark, data_dir, "time_tracking"), day)


def block_finishers(spark: SparkSession, data_dir: str, block: str = BLOCK) -> DataFrame:
    ds = read_dataset(spark, data_dir)
    return reports.block_finishers(ds.tasks, ds.checks, ds.p2p, ds.verter, block)


def block_finishers_by_block(spark: SparkSession, data_dir: str, blocks: Sequence[str] = BLOCKS) -> DataFrame:
    ds = read_dataset(spark, data_dir)
    return reports.block_finishers_by_block(ds.tasks, ds.checks, ds.p2p, ds.verter, blocks)


def block_overlap(spark: SparkSession, data_dir: str, block1: str = BLOCK1, block2: str = BLOCK2) -> DataFrame:
    ds = read_dataset(spark, data_dir)
    return reports.block_overlap(ds.peers, ds.checks, block1, block2)


def block_overlap_pairs(spark: SparkSession, data_dir: str, blocks: Sequence[str] = BLOCKS) -> DataFrame:
    ds = read_dataset(spark, data_dir)
    return reports.block_overlap_pairs(ds.peers, ds.checks, blocks)


def completed_two_not_third(
    spark: SparkSession, data_dir: str, task1: str = TASK1, task2: str = TASK2, task3: str = TASK3
) -> DataFrame:
    ds = read_dataset(spark, data_dir)
    return reports.completed_two_not_third(ds.peers, ds.checks, ds.p2p, ds.verter, task1, task2, task3)


def streak_days(spark: SparkSession, data_dir: str, n: int = STREAK_N) -> DataFrame:
    ds = read_dataset(spark, data_dir)
    return reports.streak_days(ds.checks, ds.p2p, ds.xp, ds.tasks, n)


def early_arrivals(spark: SparkSession, data_dir: str, t: str = EARLY_TIME, n: int = EARLY_N) -> DataFrame:
    return reports.early_arrivals(read_table(spark, data_dir, "time_tracking"), t, n)


def birth_month_early_share(spark: SparkSession, data_dir: str) -> DataFrame:
    ds = read_dataset(spark, data_dir)
    return reports.birth_month_early_share(ds.time_tracking, ds.peers)


# --- constraint audits -------------------------------------------------------

def null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return constraints.null_violations(read_dataset(spark, data_dir))


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return constraints.key_violations(read_dataset(spark, data_dir))


def orphan_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return constraints.orphan_violations(read_dataset(spark, data_dir))


def domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return constraints.domain_violations(read_dataset(spark, data_dir))


def dataset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return constraints.dataset_audit(read_dataset(spark, data_dir))


# --- rule audits over stored tables --------------------------------------------

def audit_prerequisites(spark: SparkSession, data_dir: str) -> DataFrame:
    ds = read_dataset(spark, data_dir)
    return guards.audit_prerequisites(ds.checks, ds.tasks, ds.p2p, ds.verter)


def audit_review_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    return guards.audit_event_sequences(read_table(spark, data_dir, "p2p"))


def audit_grader_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    return guards.audit_event_sequences(read_table(spark, data_dir, "verter"))


def audit_presence_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    return guards.audit_presence_sequences(read_table(spark, data_dir, "time_tracking"))


def audit_xp(spark: SparkSession, data_dir: str) -> DataFrame:
    ds = read_dataset(spark, data_dir)
    return guards.audit_xp(ds.xp, ds.checks, ds.p2p, ds.verter, ds.tasks)


def guard_xp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored XP row judged as a new award (seq = id)."""
    ds = read_dataset(spark, data_dir)
    candidates = ds.xp.distinct().withColumn("seq", F.col("id"))
    return guards.guard_xp(candidates, ds.checks, ds.p2p, ds.verter, ds.tasks)


# --- write jobs ----------------------------------------------------------------

AS_OF = dt.date(2025, 9, 1)
DAY_OF_COMMANDS = AS_OF


def _log(spark: SparkSession, data_dir: str, job: str, output_root: str | None) -> AppendLog:
    return AppendLog(spark, output_root or new_run_folder(spark, job), read_dataset(spark, data_dir))


def derive_transfers(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Derive ledger rows from review starts and append them to the ledger with new ids."""
    return writes.apply_transfers(_log(spark, data_dir, "derive_transfers", output_root), batch_id=1)


def ledger_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    ds = read_dataset(spark, data_dir)
    return writes.ledger_drift(ds.transferred_points, ds.p2p, ds.checks)


def award_xp(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Apply the stored award requests; accepted awards are appended to xp."""
    log = _log(spark, data_dir, "award_xp", output_root)
    return writes.apply_awards(log, read_table(spark, data_dir, "xp_awards"), batch_id=1)


def register_reviews(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF, output_root: str | None = None
) -> DataFrame:
    """Apply the day's review commands; attempts, review events and ledger rows are appended."""
    log = _log(spark, data_dir, "register_reviews", output_root)
    return writes.apply_review_commands(log, read_table(spark, data_dir, "review_commands"), as_of, batch_id=1)


def streak_scenario(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF, n: int = STREAK_N, output_root: str | None = None
) -> DataFrame:
    """Register review commands, then apply award requests, then report streak days on the result."""
    log = _log(spark, data_dir, "streak_scenario", output_root)
    writes.apply_review_commands(log, read_table(spark, data_dir, "review_commands"), as_of, batch_id=1)
    writes.apply_awards(log, read_table(spark, data_dir, "xp_awards"), batch_id=2)
    after = log.current()
    return reports.streak_days(after.checks, after.p2p, after.xp, after.tasks, n)


# --- CSV exchange ----------------------------------------------------------------

def export_csv(
    spark: SparkSession, data_dir: str, table: str = "p2p", folder: str | None = None, sep: str = ","
) -> DataFrame:
    """Export one table as CSV parts and return the rows read back by the CSV loader."""
    folder = folder or f"{new_run_folder(spark, 'export_csv')}/{table}"
    csv.export_csv(read_table(spark, data_dir, table), folder, sep)
    return csv.load_csv(spark, folder, table, sep, multiline=True)


def export_dataset(spark: SparkSession, data_dir: str, root: str | None = None, sep: str = ",") -> DataFrame:
    """Export all ten tables as CSV folders under ``root``; one row per table with its row count."""
    root = root or new_run_folder(spark, "export_dataset")
    return csv.export_dataset(read_dataset(spark, data_dir), root, sep)


# --- community ---------------------------------------------------------------

def recommendation_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    ds = read_dataset(spark, data_dir)
    times = read_table(spark, data_dir, "recommendation_times")
    return community.recommendation_hits(ds.recommendations, times, ds.p2p, ds.checks)


def friends_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    ds = read_dataset(spark, data_dir)
    return community.friends_overlap(ds.friends, ds.checks, ds.p2p, ds.verter)


def reviewer_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return community.reviewer_load(read_table(spark, data_dir, "p2p"))


def peer_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    ds = read_dataset(spark, data_dir)
    return community.peer_streaks(ds.checks, ds.p2p, ds.xp, ds.tasks)


def task_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    ds = read_dataset(spark, data_dir)
    return community.task_funnel(ds.peers, ds.tasks, ds.checks, ds.p2p, ds.verter)


def review_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    ds = read_dataset(spark, data_dir)
    return community.review_circles(ds.p2p, ds.checks)


def campus_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    return occupancy.campus_occupancy(read_table(spark, data_dir, "time_tracking"))


def friends_on_campus(spark: SparkSession, data_dir: str) -> DataFrame:
    return occupancy.friends_on_campus(read_table(spark, data_dir, "friends"), read_table(spark, data_dir, "time_tracking"))


def reviewer_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return community.reviewer_rank(read_table(spark, data_dir, "p2p"), read_table(spark, data_dir, "checks"))


def task_ancestry(spark: SparkSession, data_dir: str) -> DataFrame:
    ds = read_dataset(spark, data_dir)
    return community.task_ancestry(ds.checks, ds.tasks, ds.p2p, ds.verter)


def task_paths(spark: SparkSession, data_dir: str, min_share: float = MIN_SHARE) -> DataFrame:
    ds = read_dataset(spark, data_dir)
    return progress.task_paths(ds.checks, ds.p2p, ds.verter, min_share)


def completion_history(spark: SparkSession, data_dir: str) -> DataFrame:
    ds = read_dataset(spark, data_dir)
    return progress.completion_history(ds.checks, ds.p2p, ds.verter)


def peer_profile(
    spark: SparkSession, data_dir: str, block: str = BLOCK, t: str = EARLY_TIME, n: int = EARLY_N
) -> DataFrame:
    return sql_surface.peer_profile(spark, read_dataset(spark, data_dir), block, t, n)


# --- deliveries --------------------------------------------------------------

def refill_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refill the ten tables from the raw exports in ``data_dir``; returns what was refused."""
    exports = read_dataset(spark, data_dir)
    log = AppendLog(spark, new_run_folder(spark, "refill_dataset"), exports)
    return deliveries.refill(log, exports, batch_id=1)[1]


def repair_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct the raw exports and refill the ten tables from them; returns every corrected value.

    Rows that are still refused are stored with their reason, as after a plain refill.
    """
    exports, corrected = repairs.repaired(read_dataset(spark, data_dir))
    deliveries.refill(AppendLog(spark, new_run_folder(spark, "repair_dataset"), exports), exports, batch_id=1)
    return corrected


def orphan_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The closest existing name or title for each one that is referred to but does not exist."""
    return repairs.orphan_repairs(read_dataset(spark, data_dir))


# --- stored summaries --------------------------------------------------------

def review_time_quantiles(
    spark: SparkSession, data_dir: str, periods: Sequence[tuple[dt.date, dt.date]] = PERIODS, output_root: str | None = None
) -> DataFrame:
    """Store one summary of review times per day, and answer all periods from these."""
    folder = f"{output_root or new_run_folder(spark, 'review_time_quantiles')}/daily"
    summaries.daily_review_times(read_table(spark, data_dir, "p2p")).write.mode("overwrite").parquet(folder)
    return summaries.review_time_quantiles(spark.read.parquet(folder), periods)


def reach_by_block_and_month(
    spark: SparkSession, data_dir: str, blocks: Sequence[str] = BLOCKS, output_root: str | None = None
) -> DataFrame:
    """Store one summary of the peers reached per block and month, and derive all totals from these."""
    folder = f"{output_root or new_run_folder(spark, 'reach_by_block_and_month')}/monthly"
    summaries.monthly_reach(read_table(spark, data_dir, "checks"), blocks).write.mode("overwrite").parquet(folder)
    return summaries.reach_by_block_and_month(spark.read.parquet(folder))
