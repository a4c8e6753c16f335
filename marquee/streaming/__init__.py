"""Structured Streaming jobs over the rating feed, page lookups and delivered lines.

Each job reads its table folder as a file stream, keeps its progress (and any
operator state) in a checkpoint folder, and runs until it has caught up with the
files present (``availableNow``). Stopping and restarting a job resumes from the
last committed micro-batch; every sink is either Spark's exactly-once file sink
or an idempotent keyed upsert, so a replayed batch neither loses nor repeats rows.
"""
