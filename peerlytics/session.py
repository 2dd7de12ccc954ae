"""Session helpers: where jobs may keep intermediate and output data."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

BUSY_KEY_BYTES = "64m"  # shuffled rows of one key that one task may take


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job scratch tables.

    It is read from ``spark.checkpoint.dir``, else from the folder given to
    ``setCheckpointDir``.  Only a local session without either gets a fresh folder
    of its own; on a cluster a setting is required, because executors must see the
    folder and a machine-local folder would not survive a lost executor.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not context.getCheckpointDir():
        if not root and not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        context.setCheckpointDir(root or tempfile.mkdtemp(prefix="peerlytics-"))
    return (root or context.getCheckpointDir()).rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A folder under the shared root that no other run uses."""
    return f"{shared_root(spark)}/peerlytics/{job}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and read it from there.

    Used where one intermediate feeds several branches of a plan: each branch
    prunes different columns, so Spark would otherwise recompute (and rescan)
    it per branch.  A reliable checkpoint survives lost executors and cuts the
    lineage.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Run what is computed within with ``name`` set to ``value``, then restore the session's own setting."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


@contextmanager
def busy_keys_split(spark: SparkSession) -> Iterator[None]:
    """Within, joins deal the rows of a very frequent key, such as a shared badge, out to several tasks.

    Spark doesn't do so by itself where the next step needs a key's rows together, as it then has to
    shuffle once more.  With this it does, but only in joins that do have such a key.  The other side
    must not be grouped by the join's key in the same plan: group it before, with :func:`materialize`.
    """
    with ExitStack() as settings:
        settings.enter_context(setting(spark, "spark.sql.adaptive.forceOptimizeSkewedJoin", "true"))
        settings.enter_context(setting(spark, "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", BUSY_KEY_BYTES))
        yield


def store(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` as Parquet, drop its shuffle files at once, and read it from there.

    Spark otherwise keeps shuffle files until the driver next collects garbage, so
    that steps which follow each other would need disk for all of them together.
    """
    with setting(df.sparkSession, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
