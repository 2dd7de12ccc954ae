"""Changes between two exports: against a plain comparison, and by following them."""

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from peerlytics.plans.changes import apply_changes, table_changes, write_changes
from peerlytics.schema import TABLES, row_key_column
from peerlytics.session import new_run_folder
from peerlytics.sources.tables import read_dataset
from tests.compare import rows_of


def later_export(ds):
    """The dataset a made-up day later: rows are gone, new, changed or repeated."""
    tables = {}
    for name in TABLES:
        key = F.col(row_key_column(name)).cast("string")
        last = ds.table(name).columns[-1]
        rows = ds.table(name).where(~key.endswith("2"))
        tables[name] = rows.withColumn(last, F.when(~key.endswith("1"), F.col(last))).union(rows.where(key.endswith("3")).where(~key.endswith("1")))
    return ds.replace(**tables)


def plain_changes(before, after):
    sides = []
    for df in (before, after):
        groups = defaultdict(set)
        for row in df.collect():
            groups[row[0]].add(tuple(row))
        sides.append(groups)
    old, new = sides
    kind = lambda k: "added" if k not in old else "removed" if k not in new else "changed"
    return {k: kind(k) for k in old.keys() | new.keys() if old.get(k) != new.get(k)}


def test_changes_bring_a_copy_up_to_date(spark, odd):
    before = read_dataset(spark, odd)
    before = before.replace(**{n: before.table(n).where(~F.col(row_key_column(n)).cast("string").endswith("0")) for n in TABLES})
    after = later_export(read_dataset(spark, odd))
    folder = new_run_folder(spark, "test-changes")
    found = {(r.table_name, r.row_key): r.change for r in write_changes(before, after, f"{folder}/changes").collect()}
    assert found == {(n, str(k)): c for n in TABLES for k, c in plain_changes(before.table(n), after.table(n)).items()}
    assert {"added", "changed", "removed"} == set(found.values())
    apply_changes(before, f"{folder}/changes", f"{folder}/copy")
    copy = read_dataset(spark, f"{folder}/copy")
    for name in TABLES:
        assert rows_of(copy.table(name).distinct()) == rows_of(after.table(name).distinct())


def test_equal_exports_and_odd_keys(spark):
    schema = "id long, day date"
    day = dt.date(2024, 5, 6)
    old = spark.createDataFrame([(None, day), (-5, day), (0, None), (7, day), (7, None), (9**18, day)], schema)
    assert table_changes(old, old.union(old), "id").count() == 0
    new = spark.createDataFrame([(None, None), (-5, day), (0, None), (7, day), (8, None)], schema)
    forth = {r.id: r.change for r in table_changes(old, new, "id").collect()}
    back = {r.id: r.change for r in table_changes(new, old, "id").collect()}
    assert forth == {None: "changed", 7: "changed", 8: "added", 9**18: "removed"}
    swapped = {"added": "removed", "removed": "added", "changed": "changed"}
    assert back == {k: swapped[c] for k, c in forth.items()}
    assert {r.change for r in table_changes(old.limit(0), old, "id").collect()} == {"added"}


def test_a_value_that_moves_to_the_column_beside_it_is_a_change(spark):
    schema = "id long, checking_peer string, checked_peer string"
    old = spark.createDataFrame([(1, "ann", None), (2, "bob", None)], schema)
    new = spark.createDataFrame([(1, None, "ann"), (2, "bob", None)], schema)
    assert [tuple(r) for r in table_changes(old, new, "id").collect()] == [(1, "changed")]
