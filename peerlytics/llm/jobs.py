"""Ready-to-run corpus jobs over a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlytics.llm import (
    collocations,
    exact_duplicates,
    language_model,
    mixing,
    near_duplicates,
    nearest,
    quality,
    sentence_pieces,
    sharding,
    sim_hash,
    url_filter,
    whitening,
)

PIECES = "piece_bpe_32k.model"


def model_file() -> str:
    """The byte-pair model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECES)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard of eight, its place there, and its shard once there are nine."""
    return sharding.sharded(_table(spark, folder, "documents"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their runs of four words."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"), size=4)


def score_by_language_model(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of all documents under a model of nine tenths of them."""
    return language_model.cross_scored(_table(spark, folder, "documents"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """An order of all documents that holds sources to the square roots of their sizes."""
    documents = _table(spark, folder, "documents")
    return mixing.mixed(documents, mixing.evened_weights(documents))


def judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked."""
    return url_filter.judged_urls(_table(spark, folder, "pages"))


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors for every fiftieth vector."""
    return nearest.nearest(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of all documents."""
    return sentence_pieces.encoded(_table(spark, folder, "documents"), model_file())


def group_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with the same text but for white space."""
    return exact_duplicates.exact_duplicates(_table(spark, folder, "documents"))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is a good one."""
    return quality.quality_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector along the four directions of largest variance, in units of its deviation there."""
    found = whitening.whitened(_table(spark, folder, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").cast("long"))


def mine_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words occur together most strikingly."""
    return collocations.collocations(_table(spark, folder, "documents"))


def group_similar_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints, from runs of four words, differ in four bits or fewer."""
    return sim_hash.similar_fingerprints(_table(spark, folder, "documents"), size=4)
