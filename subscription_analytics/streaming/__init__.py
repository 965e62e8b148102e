"""Structured Streaming jobs over the subscriber and viewing feeds.

Each job reads its feed as a file stream with the declared schema, keeps its
progress in a checkpoint folder (so it can stop and restart without losing
or double-applying rows) and writes results idempotently per micro-batch.
"""
