"""Structured Streaming versions of the ingest and totals jobs.

Both jobs keep their progress in a checkpoint folder and write through
``foreachBatch`` into folders keyed by the micro-batch id, overwriting that
batch's folder on replay, so a restart after a failure neither drops nor
doubles output.
"""
