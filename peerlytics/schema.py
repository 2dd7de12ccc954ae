"""Declared schemas of the school tables and of the command inputs.

Columns are listed in the order of the exported files.  Nothing is ever
inferred: readers apply these schemas, and audits check the rules declared
here (required columns, keys and references).
"""

from pyspark.sql import types as T

# The three review and grader labels; anything else is a domain violation.
STATES = ("Start", "Success", "Failure")
START = "Start"
SUCCESS = "Success"
FAILURE = "Failure"

# Turnstile states: 1 is an entry, 2 an exit.
ENTRY = 1
EXIT = 2


def _schema(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


S, L, I, D, TS, DBL = (
    T.StringType(),
    T.LongType(),
    T.IntegerType(),
    T.DateType(),
    T.TimestampNTZType(),
    T.DoubleType(),
)

SCHEMAS = {
    "peers": _schema(("nickname", S), ("birthday", D)),
    "tasks": _schema(("title", S), ("parent_task", S), ("max_xp", I)),
    "checks": _schema(("id", L), ("peer", S), ("task", S), ("date", D)),
    "p2p": _schema(("id", L), ("check_id", L), ("checking_peer", S), ("state", S), ("time", TS)),
    "verter": _schema(("id", L), ("check_id", L), ("state", S), ("time", TS)),
    "transferred_points": _schema(
        ("id", L), ("checking_peer", S), ("checked_peer", S), ("points_amount", I)
    ),
    "friends": _schema(("id", L), ("peer1", S), ("peer2", S)),
    "recommendations": _schema(("id", L), ("peer", S), ("recommended_peer", S)),
    "xp": _schema(("id", L), ("check_id", L), ("xp_amount", I)),
    "time_tracking": _schema(("id", L), ("peer", S), ("date", D), ("time", S), ("state", I)),
    # When each recommendation was made; a log beside the ten tables.
    "recommendation_times": _schema(("recommendation_id", L), ("time", TS)),
    # Command inputs of the write jobs.
    "review_commands": _schema(
        ("seq", L), ("checkee", S), ("checker", S), ("task", S), ("state", S), ("time", S)
    ),
    "xp_awards": _schema(("seq", L), ("peer", S), ("task", S), ("rate", DBL)),
}

# The ten school tables, parents before children (the order loads must follow).
TABLES = (
    "peers",
    "tasks",
    "checks",
    "p2p",
    "verter",
    "transferred_points",
    "friends",
    "recommendations",
    "xp",
    "time_tracking",
)

# Columns that must hold a value.  Only peers.birthday and tasks.parent_task
# are nullable by design.
REQUIRED = {
    name: tuple(f.name for f in SCHEMAS[name].fields)
    for name in TABLES
    if name not in ("peers", "tasks")
}
REQUIRED["peers"] = ("nickname",)
REQUIRED["tasks"] = ("title", "max_xp")

# Key columns: a value may be held by one row only.  xp.check_id is a second
# unique key (an attempt is credited once).
KEYS = {name: ("id",) for name in TABLES}
KEYS["peers"] = ("nickname",)
KEYS["tasks"] = ("title",)
KEYS["xp"] = ("id", "check_id")

# The fourteen declared references: (table, column, parent table, parent column).
REFERENCES = (
    ("tasks", "parent_task", "tasks", "title"),
    ("checks", "peer", "peers", "nickname"),
    ("checks", "task", "tasks", "title"),
    ("p2p", "check_id", "checks", "id"),
    ("p2p", "checking_peer", "peers", "nickname"),
    ("verter", "check_id", "checks", "id"),
    ("transferred_points", "checking_peer", "peers", "nickname"),
    ("transferred_points", "checked_peer", "peers", "nickname"),
    ("friends", "peer1", "peers", "nickname"),
    ("friends", "peer2", "peers", "nickname"),
    ("recommendations", "peer", "peers", "nickname"),
    ("recommendations", "recommended_peer", "peers", "nickname"),
    ("xp", "check_id", "checks", "id"),
    ("time_tracking", "peer", "peers", "nickname"),
)

# Tables whose state column must hold one of STATES.
LABELLED = ("p2p", "verter")


def row_key_column(table: str) -> str:
    """The column that identifies a row in reports: the table's first column."""
    return SCHEMAS[table].fields[0].name
