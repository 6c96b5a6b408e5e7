"""Structured Streaming jobs: landing-file ingest and continuously
maintained aggregates over appended fact rows.

Every query keeps its progress in a checkpoint folder, so a stop and
restart neither loses nor repeats input.  No query has a watermark: late
orders and late months are never dropped, and the state of the exact
distinct counts lives in the state store, spread over tasks by key.
"""
