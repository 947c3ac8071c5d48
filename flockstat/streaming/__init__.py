"""Structured Streaming jobs: live trends, window counts, posting and follow commands.

Every job keeps its read positions and state in a checkpoint folder and
writes its output keyed by micro-batch id (or through Spark's exactly-once
file sink), so a job stopped after any micro-batch resumes from the
checkpoint without losing or repeating rows.
"""
