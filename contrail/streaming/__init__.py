"""Structured Streaming versions of the reports.

Legs (or landed CSV lines) arrive as files in a landing folder and are read
by Spark's file source in arrival order. Every job keeps its progress in a
checkpoint folder and writes each micro-batch to its own ``batch_id=N``
partition with overwrite, so a restart resumes where it stopped and a
replayed batch replaces its own output instead of adding to it.
"""
