"""Structured Streaming jobs that update tables incrementally as clicks and orders arrive.

Rows can arrive days late and must still be counted, so no job uses a watermark. To avoid unbounded streaming
state, jobs whose results grow over time store their state in partitioned tables. A micro-batch rewrites only
the days it changes, and most jobs read only those days. The visits job reads every day from the batch's earliest
click onward, and click ingestion looks up event IDs in an index. Spark may replay the last micro-batch after a
restart, so every sink is idempotent.
"""
