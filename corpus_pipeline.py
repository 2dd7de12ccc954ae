"""From raw documents to token ids: each stage works on what the one before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from peerlytics.llm.exact_duplicates import keep_first_copies
from peerlytics.llm.jobs import model_file
from peerlytics.llm.mixing import PLACES, evened_weights, in_mixed_order
from peerlytics.llm.near_duplicates import keep_one_of_each
from peerlytics.llm.quality import keep_good
from peerlytics.llm.sentence_pieces import encoded
from peerlytics.session import new_run_folder


def reject_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    return keep_good(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one of the documents with the same text."""
    return keep_first_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group that shares four fifths of its runs of five words."""
    return keep_one_of_each(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Puts all documents in an order that holds every source to its weight, and notes each one's slot and place there."""
    return in_mixed_order(docs, evened_weights(docs), places=True)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, beside its slot and place in the mix."""
    return encoded(docs, model_file(), keep=PLACES)


STAGES = [
    ("quality", reject_poor),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("mixing", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents in `sf_dir`; each stage's result is stored in the shared folder.

    The token ids come in the order of the mix, which reading stored files alone would not keep.
    """
    folder = new_run_folder(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs.orderBy(*PLACES)
