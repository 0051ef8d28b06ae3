"""Structured Streaming jobs over arriving reports and feed files.

Every job keeps its progress (and any aggregation state) in a checkpoint
folder, so it can be stopped and restarted at any point: each input file
is read once, and each micro-batch's output is written idempotently
(file sink with its commit log, or per-batch folders that a replayed
batch overwrites).
"""
