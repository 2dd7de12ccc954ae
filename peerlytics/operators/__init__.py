"""Reusable relational shapes: latest row per key, ordered carry, ids, netting."""

from peerlytics.operators.ids import assign_ids
from peerlytics.operators.latest import latest_by
from peerlytics.operators.netting import signed_pairs
from peerlytics.operators.sequence import carry, run_starts

__all__ = ["assign_ids", "carry", "latest_by", "run_starts", "signed_pairs"]
