"""Structured Streaming jobs over raw files arriving in a landing folder.

Every job keeps its progress in a checkpoint folder, so a stopped job
restarts where it left off: file sinks commit each micro-batch exactly once
through their metadata log, and ``foreachBatch`` sinks record the epoch of
every committed table version and skip epochs already recorded.
"""
