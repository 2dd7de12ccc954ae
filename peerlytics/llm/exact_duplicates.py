"""Exact copies of documents: grouped by a 128-bit hash of the text, told apart by its bytes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evenly_spaced(text: Column) -> Column:
    """The text with each run of white space as one space; null is empty. Most texts need no pattern for it."""
    text = F.coalesce(text, F.lit(""))
    for sign in "\t\n\v\f\r":
        text = F.replace(text, F.lit(sign), F.lit(" "))
    return F.when(F.contains(text, F.lit("  ")), F.regexp_replace(text, " {2,}", " ")).otherwise(text)


def exact_duplicates(documents: DataFrame, content_hash: Callable[[Column], Column] = lambda text: F.unhex(F.md5(text))) -> DataFrame:
    """One row per document: `keep_id` (smallest id with an equal text), `group_size`, `kept` and `text_sha256`.

    Texts are equal if they are identical once each run of white space (space, tab, line feed,
    vertical tab, form feed, carriage return) is one space; null counts as empty. A group's key is
    the hash and then the text itself, so texts with equal hashes but other bytes stay apart. Copies
    collapse to one row per task before the shuffle, however many there are. Ids are unique.
    """
    hashed = documents.select("doc_id", evenly_spaced(F.col("text")).alias("same")).withColumn("hash", content_hash(F.col("same")))
    groups = hashed.groupBy("hash", "same").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    groups = groups.select("hash", F.sha2("same", 256).alias("text_sha256"), "keep_id", "group_size")
    rows = hashed.select("doc_id", "hash", F.sha2("same", 256).alias("text_sha256"))
    return rows.join(groups, ["hash", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256"
    )


def keep_first_copies(documents: DataFrame) -> DataFrame:
    """The documents without exact copies: of equal texts the one with the smallest id, all columns as they are."""
    return documents.join(exact_duplicates(documents).where("NOT kept").select("doc_id"), "doc_id", "left_anti")
