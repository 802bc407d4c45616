"""Structured Streaming jobs: landing responses, latest vintages, load alerts, incremental panel.

Each job reads its source as a file stream, keeps progress in a checkpoint
folder (so a restart resumes exactly where the last committed batch ended)
and writes either to an exactly-once file sink or, through ``foreachBatch``,
to staging snapshots with an idempotent merge.
"""
