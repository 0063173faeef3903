"""Structured Streaming jobs over landing folders.

Log files land in a folder over time.  A file stream source takes them in
modification-time order, a bounded number per micro-batch, and every job
keeps a checkpoint so that a restarted query continues where it stopped.
Results are either written through Spark's file sink (exactly-once through
its commit log) or as per-batch outputs overwritten by batch id, so a
replayed batch replaces its own output instead of adding to it.
"""
