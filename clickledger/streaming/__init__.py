"""Structured Streaming jobs that incrementally update tables as files arrive.

Rows and their duplicates can arrive weeks late and out of order, so any watermark would drop data,
and Spark's state store would have to retain every ID indefinitely. These streams keep their state
in date-partitioned tables instead, and each micro-batch reads only the affected partitions.
Batch processing is idempotent.
"""
