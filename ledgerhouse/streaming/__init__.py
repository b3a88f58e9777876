"""Structured Streaming jobs over payment files as they land.

Append-only outputs (the ledger, alert tables) use Spark's file sink, whose
metadata log makes each micro-batch visible exactly once.  Running totals use
stateful aggregations in update mode; each micro-batch's changed rows are
appended to a changelog under a commit (see ``sources.commit_log``) and the
current table is the latest row per key.  Every job keeps a checkpoint, so
stopping and starting it again neither loses nor repeats a line.
"""
