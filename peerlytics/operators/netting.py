"""Signed expansion of a ledger: every transfer counts for both parties."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def signed_pairs(ledger: DataFrame, a: str, b: str, amount: str) -> DataFrame:
    """Rows (peer1, peer2, amount): (a, b, +n) and (b, a, -n) for each ledger row.

    One scan emits both directions (``inline`` of a two-element array), instead of
    reading the ledger twice for a ``union all``.
    """
    forward = F.struct(F.col(a).alias("peer1"), F.col(b).alias("peer2"), F.col(amount).alias("amount"))
    reverse = F.struct(F.col(b).alias("peer1"), F.col(a).alias("peer2"), (-F.col(amount)).alias("amount"))
    return ledger.select(F.inline(F.array(forward, reverse)))
