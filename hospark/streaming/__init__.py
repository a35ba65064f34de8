"""Structured Streaming jobs: the audit monitor, daily deletions and mail ingestion.

Each job reads files as they land in a table folder, keeps its progress in a
checkpoint folder and writes every micro-batch idempotently (a replayed batch
replaces its own output), so a stop and restart never loses or repeats rows.
"""
