"""A copy of the school tables for research: names become pseudonyms, figures stay."""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerlytics.schema import REFERENCES, TABLES
from peerlytics.sources.tables import Dataset, table_path

#: The columns that hold names of peers, by table.
NAME_COLUMNS = {t: [c for table, c, parent, _ in REFERENCES if (table, parent) == (t, "peers")] for t in TABLES} | {"peers": ["nickname"]}


def pseudonym(name: Column, secret: str) -> Column:
    """The name's HMAC-SHA256 under ``secret``, in hex: without the secret it can't be computed from the name."""
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    inner, outer = (F.lit(bytearray(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(name, "UTF-8")), 256))), 256)


def pseudonymised(ds: Dataset, secret: str) -> Dataset:
    """The ten tables with pseudonyms in all columns that hold peers' names, unknown peers' too.

    Birthdays keep their month and become the first of it in 2000.  All other values, NULLs and repeated
    rows stay, so reports give the same figures.  The secret is part of the query's plan: keep Spark's
    event logs of the run as private as the list of names.
    """
    if not secret:
        raise ValueError("pseudonyms need a secret")
    tables = {}
    for name, rows in ds.items():
        new = {c: pseudonym(F.col(c), secret) for c in NAME_COLUMNS[name]}
        if name == "peers":
            new["birthday"] = F.make_date(F.lit(2000), F.month("birthday"), F.lit(1))
        tables[name] = rows.withColumns(new) if new else rows
    return Dataset(**tables)


def named_rows(ds: Dataset, secret: str) -> DataFrame:
    """(peer, pseudonym, row_count): every name, and how many distinct rows of the ten tables hold it."""
    held = [
        ds.table(t).distinct().select(F.explode(F.array_distinct(F.array(*columns))).alias("peer")).groupBy("peer").count()
        for t, columns in NAME_COLUMNS.items() if columns
    ]
    names = reduce(DataFrame.unionByName, held).where("peer IS NOT NULL").groupBy("peer").agg(F.sum("count").alias("row_count"))
    return names.select("peer", pseudonym(F.col("peer"), secret).alias("pseudonym"), "row_count")


def write_pseudonymised(ds: Dataset, secret: str, copy: str, names: str) -> DataFrame:
    """Write the copy's ten tables to the folder ``copy`` and the list of names to ``names``, apart from it; returns the list.

    Files are compressed by Zstandard, which halves pseudonyms; Snappy leaves them as long as they are.
    """
    for name, rows in pseudonymised(ds, secret).items():
        rows.write.mode("overwrite").option("compression", "zstd").parquet(table_path(copy, name))
    named_rows(ds, secret).write.mode("overwrite").option("compression", "zstd").parquet(names)
    return ds.peers.sparkSession.read.parquet(names)
