"""peerlytics: analytics for a peer-reviewed learning programme on Apache Spark.

The ten school tables (peers, tasks, attempts, review and grader logs, the points
ledger, friendships, recommendations, XP awards and the turnstile log) are
plain DataFrames.  Every report, audit, guard and write job is a function from
DataFrames to a lazy DataFrame, so Catalyst plans each one as a whole and the
work runs on the executors.
"""

import sys

from pyspark import cloudpickle

from peerlytics.schema import SCHEMAS, STATES, TABLES

# The few functions that run in Python workers (grouped replays and streaming
# state) are shipped with their code, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["SCHEMAS", "STATES", "TABLES"]
