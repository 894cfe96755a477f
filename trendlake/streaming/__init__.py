"""Structured Streaming jobs over landed responses.

A landing folder of Parquet files is read as a stream. Every micro-batch
first stores its responses, then recomputes only the derived partitions it
touched; all writes replace whole partitions, so replaying a batch after a
failure or restart changes nothing. Progress is kept in a checkpoint.
"""
