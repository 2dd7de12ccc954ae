"""A pseudonymised copy hides names but gives the same reports."""

import hashlib
import hmac
from collections import Counter

import pytest
from pyspark.sql import functions as F

from peerlytics import jobs
from peerlytics.plans.sharing import NAME_COLUMNS, pseudonym, write_pseudonymised
from peerlytics.schema import TABLES
from peerlytics.session import new_run_folder
from peerlytics.sources.tables import read_dataset
from tests.compare import rows_of

SECRET = "made up for this test"


def plain_pseudonym(name, secret=SECRET):
    return None if name is None else hmac.new(secret.encode(), name.encode(), hashlib.sha256).hexdigest()


@pytest.mark.parametrize("secret", ["s", SECRET, "é" * 70])
def test_pseudonyms_are_keyed_hashes(spark, secret):
    names = ["ana", "Ana", "ana ", "", "Жук😀"]  # made-up logins
    found = spark.createDataFrame([(n,) for n in names], "peer string").select("peer", pseudonym(F.col("peer"), secret)).collect()
    assert dict(map(tuple, found)) == {n: plain_pseudonym(n, secret) for n in names}


def test_reports_over_the_copy_equal_the_originals(spark, odd):
    ds, root = read_dataset(spark, odd), new_run_folder(spark, "test-sharing")
    names = write_pseudonymised(ds, SECRET, f"{root}/copy", f"{root}/names")
    counts = Counter()
    for t in TABLES:
        for row in {tuple(r) for r in ds.table(t).collect()}:
            counts.update({row[ds.table(t).columns.index(c)] for c in NAME_COLUMNS[t]} - {None})
    assert {tuple(r) for r in names.collect()} == {(n, plain_pseudonym(n), k) for n, k in counts.items()}
    copy = read_dataset(spark, f"{root}/copy")
    assert all(copy.table(t).count() == ds.table(t).count() for t in TABLES)
    for report, columns in {"pair_balances": 2, "task_completion": 1, "streak_days": 0, "birth_month_early_share": 0}.items():
        hidden = Counter()
        for row, n in rows_of(getattr(jobs, report)(spark, odd)).items():
            hidden[tuple(plain_pseudonym(v) if i < columns else v for i, v in enumerate(row))] += n
        assert rows_of(getattr(jobs, report)(spark, f"{root}/copy")) == hidden


def test_pseudonyms_are_stored_in_half_their_length(spark, tiny, tmp_path):
    ds = read_dataset(spark, tiny)
    peers = spark.range(50_000).select(F.col("id").cast("string").alias("nickname"), F.lit(None).cast("date").alias("birthday"))
    write_pseudonymised(ds.replace(peers=peers), SECRET, str(tmp_path / "copy"), str(tmp_path / "names"))
    assert sum(f.stat().st_size for f in (tmp_path / "copy/peers.parquet").glob("*.parquet")) < 45 * 50_000
