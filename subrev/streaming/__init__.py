"""Incremental jobs on Structured Streaming.

Each job reads an append-only feed (lifecycle events in arrival order, or the
payment processor's charge feed) with the file source and records its progress
in the streaming checkpoint. Results are either a small streaming aggregation
published whole each micro-batch (the MRR bridge: one row per month) or
per-batch merges into a latest-version table keyed by payment or customer, and
every write is committed once per batch id, so a job stopped at any point
resumes from its saved progress without missing or double-counting rows.
"""
