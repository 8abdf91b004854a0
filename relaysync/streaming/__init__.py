"""Structured Streaming forms of the sync jobs.

Every job reads landed files with a fixed schema, keeps its progress in a
checkpoint folder, and writes results so that a stop and restart from the
checkpoint neither loses nor repeats work.  Results that are replaced as input
arrives are kept as an epoch-partitioned folder: each micro-batch writes one
``epoch=N`` partition exactly once, and readers take the newest one.
"""
