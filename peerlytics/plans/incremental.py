"""Incremental maintenance of derived state tables.

Merging a batch writes only the rows of the keys that it touches, as a new
version beside the stored ones; a reader takes each key's newest row.  Once the
versions after the first hold more rows than it does, all rows are written anew
as one version, so storage and reading stay in proportion to the table and a
small batch costs a small write.

Maintained here: the latest valid review (or grader) event per attempt, and
per-peer task completion, which combines the latest attempt per (peer, task)
with the review and grader state of that attempt.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlytics.functions.columns import is_label
from peerlytics.operators.latest import latest_by
from peerlytics.plans.state import completion_flag

VERSION = "version"
MOST_VERSIONS = 50
MANIFESTS = 8


class KeyedStateTable:
    """Rows keyed by ``keys`` at ``path``: one folder per version, and a manifest of those that count.

    A version is read only once a manifest names it, and a manifest is a single file that appears
    whole.  So a merge that dies at any point leaves the table as it was.  Each manifest has a number;
    the newest counts, and the oldest of the last few makes room for the next.  Nothing depends on the
    session's settings, so any session can open a table.  Merges must come one at a time.  Versions no
    longer named are left for readers still at work; they may be removed once there are none.

    Keys can end: a newest row for which the SQL condition ``live`` is false is never read, and goes
    when all rows are written anew.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], schema: str, live: str = "true"):
        self.live = live
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.schema = schema

    def versions(self) -> dict[int, int]:
        """The versions that count and how many rows each has, oldest first."""
        return self._manifest()[1]

    def _manifest(self) -> tuple[int, dict[int, int]]:
        try:
            written = self.spark.read.schema("number long, versions array<struct<version: long, size: long>>")
            written = written.option("ignoreMissingFiles", True).parquet(f"{self.path}/manifests")
        except AnalysisException:
            return -1, {}
        newest = written.agg(F.max(F.struct("number", "versions")).alias("newest")).first().newest
        return (newest.number, {v.version: v.size for v in newest.versions}) if newest else (-1, {})

    def _folder(self, version: int) -> str:
        return f"{self.path}/rows/{VERSION}-{version}"

    def _rows(self, versions: dict[int, int]) -> DataFrame:
        empty = self.spark.createDataFrame([], self.schema)
        if not versions:
            return empty
        stored = self.spark.read.schema(f"{self.schema}, {VERSION} long").parquet(*map(self._folder, versions))
        if len(versions) > 1:
            values = {c: c for c in empty.columns if c not in self.keys}
            stored = latest_by(stored, self.keys, [VERSION], values)
        return stored.select(*empty.columns).where(self.live)

    def read(self) -> DataFrame:
        return self._rows(self.versions())

    def _add(self, rows: DataFrame, number: int, beside: dict[int, int]) -> dict[int, int]:
        """Write ``rows`` as version ``number``, then the manifest that makes it count."""
        columns = self.spark.createDataFrame([], self.schema).columns
        sorted_rows = rows.select(*columns, F.lit(number).cast("long").alias(VERSION)).sortWithinPartitions(*self.keys)
        sorted_rows.write.mode("overwrite").parquet(self._folder(number))
        versions = beside | {number: self.spark.read.parquet(self._folder(number)).count()}
        manifest = self.spark.createDataFrame(
            [(number, list(versions.items()))], "number long, versions array<struct<version: long, size: long>>"
        )
        manifest.coalesce(1).write.mode("overwrite").parquet(f"{self.path}/manifests/slot={number % MANIFESTS}")
        return versions

    def replace_all(self, rows: DataFrame) -> None:
        """Write a full snapshot (the initial load)."""
        self._add(rows, self._manifest()[0] + 1, {})

    def put(self, rows: DataFrame) -> None:
        """Store complete new rows, whatever their keys had before.  Stored rows are not read."""
        number, versions = self._manifest()
        versions = self._add(rows, number + 1, versions)
        if len(versions) > MOST_VERSIONS or sum(versions.values()) > 2 * next(iter(versions.values())):
            self._add(self._rows(versions), number + 2, {})

    def merge(self, rebuild: Callable[[DataFrame], DataFrame], touched_keys: DataFrame) -> None:
        """Write the new rows of ``touched_keys``.

        ``rebuild(stored_rows)`` receives the stored rows of these keys and returns
        their complete new rows.  Merging the same batch again gives the same table.
        Files are sorted by key, so of the stored rows only those in the batch's range of
        keys are read.
        """
        # Aliased, so that columns of a batch that is joined again in ``rebuild`` stay apart.
        touched = touched_keys.select(*[F.col(k).alias(k) for k in self.keys]).distinct()
        first = self.keys[0]
        low, high = touched.agg(F.min(first), F.max(first)).first()
        if low is not None:
            stored = self.read().where(F.col(first).between(low, high))
            self.put(rebuild(stored.join(touched, self.keys, "left_semi")))


def _latest_event_rows(events: DataFrame) -> DataFrame:
    return latest_by(
        events, ["check_id"], ["time", "id"], {"time": "time", "id": "id", "state": "state"},
        where=is_label(F.col("state")),
    )


def event_state_table(spark: SparkSession, path: str) -> KeyedStateTable:
    return KeyedStateTable(
        spark, path, ["check_id"], "check_id bigint, time timestamp_ntz, id bigint, state string"
    )


def load_event_state(table: KeyedStateTable, events: DataFrame) -> None:
    """Initial snapshot: latest valid event per attempt."""
    table.replace_all(_latest_event_rows(events))


def upsert_event_state(table: KeyedStateTable, batch: DataFrame) -> DataFrame:
    """Merge a batch of events; only attempts with a valid batch event are touched.

    The stored row keeps the (time, id) of the current event, so the merge is a
    latest-of-two per attempt and equals a rebuild over all events.  Returns the
    keys that were touched.
    """
    fresh = _latest_event_rows(batch)

    def rebuild(stored: DataFrame) -> DataFrame:
        return latest_by(
            stored.unionByName(fresh), ["check_id"], ["time", "id"],
            {"time": "time", "id": "id", "state": "state"},
        )

    table.merge(rebuild, fresh.select("check_id"))
    return fresh.select("check_id")


def completion_tables(spark: SparkSession, root: str):
    """The four maintained tables behind per-peer task completion."""
    root = root.rstrip("/")
    review = event_state_table(spark, f"{root}/review_state")
    grader = event_state_table(spark, f"{root}/grader_state")
    latest = KeyedStateTable(
        spark, f"{root}/latest_attempt", ["peer", "task"], "peer string, task string, date date, check_id bigint"
    )
    completion = KeyedStateTable(
        spark, f"{root}/task_completion", ["peer", "task"], "peer string, task string, completed boolean"
    )
    return review, grader, latest, completion


def _latest_attempt_rows(checks: DataFrame) -> DataFrame:
    return latest_by(
        checks, ["peer", "task"], ["date", "id"], {"date": "date", "check_id": "id"},
        where=F.col("peer").isNotNull() & F.col("task").isNotNull() & F.col("date").isNotNull(),
    )


def _completion_rows(latest: DataFrame, review: DataFrame, grader: DataFrame) -> DataFrame:
    r = review.select("check_id", F.col("state").alias("review_state"))
    g = grader.select("check_id", F.col("state").alias("grader_state"))
    return latest.join(r, "check_id", "left").join(g, "check_id", "left").select(
        "peer", "task", completion_flag(F.col("review_state"), F.col("grader_state")).alias("completed")
    )


def load_task_completion(tables, checks: DataFrame, p2p: DataFrame, verter: DataFrame) -> None:
    review, grader, latest, completion = tables
    load_event_state(review, p2p)
    load_event_state(grader, verter)
    latest.replace_all(_latest_attempt_rows(checks))
    completion.replace_all(_completion_rows(latest.read(), review.read(), grader.read()))


def upsert_task_completion(
    tables, checks: DataFrame, p2p: DataFrame, verter: DataFrame
) -> None:
    """Merge new attempts and review and grader events into the maintained completion.

    A pair is recomputed when a new attempt may replace its latest attempt, or
    when its latest attempt received a review or grader event.
    """
    review, grader, latest, completion = tables
    touched_reviews = upsert_event_state(review, p2p)
    touched_grades = upsert_event_state(grader, verter)
    fresh_latest = _latest_attempt_rows(checks)

    def rebuild_latest(stored: DataFrame) -> DataFrame:
        return latest_by(
            stored.unionByName(fresh_latest), ["peer", "task"], ["date", "check_id"],
            {"date": "date", "check_id": "check_id"},
        )

    latest.merge(rebuild_latest, fresh_latest.select("peer", "task"))

    current_latest = latest.read()
    touched_attempts = touched_reviews.unionByName(touched_grades).distinct()
    affected = reduce(
        DataFrame.unionByName,
        [
            fresh_latest.select("peer", "task"),
            current_latest.join(touched_attempts, "check_id", "left_semi").select("peer", "task"),
        ],
    ).distinct()
    recomputed = _completion_rows(
        current_latest.join(affected, ["peer", "task"], "left_semi"), review.read(), grader.read()
    )

    def rebuild_completion(stored: DataFrame) -> DataFrame:
        return stored.join(recomputed.select("peer", "task"), ["peer", "task"], "left_anti").unionByName(recomputed)

    completion.merge(rebuild_completion, affected)
