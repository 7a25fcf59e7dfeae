"""Streaming jobs that keep tables up to date as traces, calls, replies and runs arrive.

Rows may be duplicated or arrive arbitrarily late, and must still be counted exactly once. A watermark would drop late
rows, and operator state without one would grow unbounded. These jobs therefore track processed rows in tables
partitioned by day. Each micro-batch reads only the time range it affects and is append-only: updates go to a
changelog, from which readers get the latest version. Replaying a batch after a restart is idempotent.
"""
