"""Structured Streaming jobs over arriving transaction rows and delivered files.

Each job reads a streaming DataFrame, keeps its progress in a checkpoint folder
and writes its output idempotently per micro-batch (a replayed batch overwrites
exactly what it wrote before), so a stop and restart never counts a row twice.
"""
