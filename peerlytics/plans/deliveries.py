"""Bringing whole deliveries of rows into the ten school tables.

:func:`refill` replaces all tables by those rows of raw exports that meet the
declared constraints.  :func:`append_delivery` adds new rows to stored tables,
through the constraints and each table's insert rule.  Both take the tables
parents first, write every judged row with the reason if it was refused, and
never change a row's id.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peerlytics.functions.columns import is_label
from peerlytics.operators.ids import assign_ids
from peerlytics.plans.guards import (
    INVALID_STATE,
    guard_event_sequence,
    guard_prerequisite,
    guard_presence_sequence,
    guard_xp,
)
from peerlytics.plans.writes import derive_transfers
from peerlytics.schema import KEYS, LABELLED, REFERENCES, REQUIRED, SCHEMAS, TABLES, row_key_column
from peerlytics.session import materialize
from peerlytics.sources.store import AppendLog
from peerlytics.sources.tables import Dataset

# The ledger is missing: its rows follow from the review events that are appended.
DELIVERED = ("peers", "tasks", "friends", "recommendations", "checks", "p2p", "verter", "xp", "time_tracking")

FEW = 100_000  # unknown names or ids that every task may hold


def _columns(table: str) -> list[str]:
    return [f.name for f in SCHEMAS[table].fields]


def _judge(table: str, rows: DataFrame, parents: Dataset, keys: tuple[str, ...]) -> DataFrame:
    """Distinct ``rows`` with ``reason``: the first constraint that a row breaks, or NULL.

    Rows that share a value of one of ``keys`` are all refused.  References are looked up
    in ``parents``, except those from a table to itself.  Repeated rows and shared keys are
    found together, where rows have been dealt out by the first key.
    """
    judged = rows.select(*_columns(table)).repartition(*keys[:1]).distinct()
    tests = [F.when(F.col(c).isNull(), F.lit(f"{c} is missing")) for c in REQUIRED[table]]
    if table in LABELLED:
        tests.append(F.when(~is_label(F.col("state")), F.lit(INVALID_STATE)))
    for key in keys:
        judged = judged.withColumn(f"__rows_{key}", F.count(key).over(Window.partitionBy(key)))
        tests.append(F.when(F.col(f"__rows_{key}") > 1, F.lit(f"another row has the same {key}")))
    for child, column, parent, parent_column in REFERENCES:
        if child == table and parent != table:
            unknown = _unknown(rows.select(F.col(column).alias(f"__unknown_{column}")), parents.table(parent).select(parent_column))
            judged = judged.join(unknown, F.col(column) == F.col(f"__unknown_{column}"), "left")
            tests.append(F.when(F.col(f"__unknown_{column}").isNotNull(), F.lit(f"{column} is not in {parent}")))
    return judged.select(*_columns(table), F.coalesce(*tests).alias("reason"))


def _unknown(values: DataFrame, valid: DataFrame) -> DataFrame:
    """The distinct values that are not valid.  There are few as a rule: then rows needn't be shuffled to find them."""
    name = values.columns[0]
    unknown = materialize(values.where(F.col(name).isNotNull()).distinct().join(valid, F.col(name) == F.col(valid.columns[0]), "left_anti"))
    return F.broadcast(unknown) if unknown.count() <= FEW else unknown


def _orphan(column: str, parent: str, found):
    return F.when(F.col(column).isNotNull() & found.isNull(), F.lit(f"{column} is not in {parent}"))


def _refuse_successors(tasks: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Judged tasks, with those refused too whose prerequisite is neither stored nor kept.

    Each pass follows the refusals one prerequisite further, until none is added.
    """
    refused = -1
    while (count := tasks.where("reason IS NOT NULL").count()) != refused:
        refused = count
        kept = tasks.where("reason IS NULL").select(F.col("title").alias("__title"))
        if stored is not None:
            kept = kept.unionByName(stored.select(F.col("title").alias("__title")))
        found = tasks.join(kept.distinct(), F.col("parent_task") == F.col("__title"), "left")
        reason = F.coalesce("reason", _orphan("parent_task", "tasks", F.col("__title")))
        tasks = materialize(found.select(*_columns("tasks"), reason.alias("reason")))
    return tasks


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def _keyed(table: str) -> list:
    return [F.lit(table).alias("table_name"), F.col(row_key_column(table)).cast("string").alias("row_key")]


def refill(log: AppendLog, exports: Dataset, batch_id: int | str) -> tuple[AppendLog, DataFrame]:
    """Fill all ten tables anew from ``exports``; returns the new tables and what was refused.

    A row is refused when it lacks a required value, has an invalid state, shares a key with
    another row, or refers to a row that is not kept, so refusals spread to whatever depends
    on them.  Insert rules do not apply.  The tables before the refill stay readable through
    ``log``.  Refused: (table_name, row_key), once per value of a table's first column; the
    rows themselves are under ``_results`` with their reasons.
    """
    kept, refused = exports, []
    for table in TABLES:
        judged = _judge(table, exports.table(table), kept, KEYS[table])
        if table == "tasks":
            judged = _refuse_successors(materialize(judged))
        judged = log.write_result(f"refill_{table}", judged, batch_id)
        rows = log.write_base(table, judged.where("reason IS NULL").drop("reason"), batch_id)
        kept = kept.replace(**{table: rows})
        refused.append(judged.where("reason IS NOT NULL").select(*_keyed(table)).distinct())
    return log.refilled(kept, batch_id), _union(refused)


def _guarded(table: str, rows: DataFrame, now: Dataset) -> DataFrame | None:
    """The verdicts (seq, accepted, reason) of a table's insert rule on ``rows``; None if it has no rule."""
    if table == "checks":
        return guard_prerequisite(rows, now.checks, now.tasks, now.p2p, now.verter)
    if table in LABELLED:
        return guard_event_sequence(rows, now.table(table))
    if table == "xp":
        return guard_xp(rows, now.checks, now.p2p, now.verter, now.tasks)
    if table == "time_tracking":
        return guard_presence_sequence(rows, now.time_tracking)
    return None


def _credit_once(awards: DataFrame, stored: DataFrame) -> DataFrame:
    """Judged awards, with all refused but an attempt's first to pass, and that too if XP is stored."""
    credited = stored.select(F.col("check_id").alias("__credited")).distinct()
    first = awards.where("reason IS NULL").groupBy(F.col("check_id").alias("__check")).agg(F.min("id").alias("__first"))
    joined = awards.join(credited, F.col("check_id") == F.col("__credited"), "left").join(
        first, F.col("check_id") == F.col("__check"), "left"
    )
    reason = F.coalesce(
        "reason",
        F.when(F.col("__credited").isNotNull(), F.lit("attempt already holds XP")),
        F.when(F.col("id") != F.col("__first"), F.lit("an earlier award credits the attempt")),
    )
    return joined.select(*_columns("xp"), reason.alias("reason"))


def append_delivery(log: AppendLog, delivery: Mapping[str, DataFrame], batch_id: int | str) -> DataFrame:
    """Append the rows of ``delivery`` (by table name) that pass constraints and insert rules.

    A row is judged against stored rows and those appended before it: of the tables in the
    order of ``DELIVERED``, and of its own table by the insert rule, in id order.  Delivered
    rows that share their first column are all refused.  Each review Start that is appended
    moves a point in the ledger.  Appending a batch again replaces it.

    Returns (table_name, row_key, appended, reason), once per value of a table's first column.
    """
    now, decisions = log.current(before=batch_id), []
    for table in (t for t in DELIVERED if t in delivery):
        key = row_key_column(table)
        judged = _judge(table, delivery[table], now, (key,))
        if table == "tasks":
            judged = _refuse_successors(materialize(judged), now.tasks)
        judged = log.write_result(f"constraints_{table}", judged, batch_id)
        passed = judged.where("reason IS NULL").drop("reason")
        verdicts = _guarded(table, passed.withColumn("seq", F.col(key)) if key == "id" else passed, now)
        if verdicts is not None:
            rule = verdicts.select(F.col("seq").alias("__seq"), F.col("reason").alias("__rule"))
            judged = judged.join(rule, (F.col("id") == F.col("__seq")) & F.col("reason").isNull(), "left").select(
                *_columns(table), F.coalesce("reason", "__rule").alias("reason")
            )
            if table == "xp":
                judged = _credit_once(judged, now.xp)
            judged = log.write_result(f"delivery_{table}", judged, batch_id)
        log.append(table, judged.where("reason IS NULL").drop("reason"), batch_id)
        now = now.replace(**{table: log.table(table)})
        if table == "p2p":
            points = derive_transfers(log.batch("p2p", batch_id), now.checks)
            log.append(
                "transferred_points", assign_ids(points, "p2p_id", F.max("id"), now.transferred_points), batch_id
            )
        decisions.append(
            judged.groupBy(*_keyed(table)).agg(F.min("reason").alias("reason"))
            .select("table_name", "row_key", F.col("reason").isNull().alias("appended"), "reason")
        )
    return _union(decisions)
