"""Structured Streaming jobs that update tables incrementally as files arrive.

Rows can arrive weeks late and clock skew can reach years, so a watermark would drop valid data, and
without one Spark's state store would grow unbounded. These jobs keep their state in partitioned
tables instead, and each micro-batch reads only the affected partitions.
"""
