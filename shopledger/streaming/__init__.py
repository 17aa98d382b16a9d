"""Structured Streaming versions of the live counters.

Each stream reads raw rows appended as Parquet files to a landing folder,
keeps its state in a checkpoint folder (so a restart resumes exactly where it
stopped), and after every micro-batch either appends to a file sink or
publishes a whole new version of its result table through the publish log.
"""
