"""Reusable relational operators built from Spark's own expressions.

Per-series operators (deduplication, previous tick, nearest earlier tick)
partition by the series key *and* an epoch-aligned time bucket, so one busy
series is spread over many tasks instead of landing in one.
"""
