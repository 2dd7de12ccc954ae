"""Structured Streaming jobs: the school's rules and derived state over unbounded logs.

Every job reads a streaming DataFrame, keeps what it needs in Spark's state
store (or in a keyed table merged per micro-batch) and writes through a sink
that is exactly-once with its checkpoint, so a stopped job resumes where it
left off without writing a row twice.  Rows are judged on arrival and never
dropped for their age; since a closed attempt can reopen, state never expires.
"""
