"""Structured Streaming jobs over order files delivered into a folder.

Each job reads new files as they appear, keeps its progress and any state in
a checkpoint folder, and writes through exactly-once sinks (the file sink's
commit log, or idempotent per-batch writes keyed by batch id), so a job
stopped at any point and restarted neither loses nor repeats rows.
"""
