"""Structured Streaming jobs that incrementally update tables as new data arrives.

Readings can arrive years late and must still be included, so no job sets a watermark. Monthly and seasonal
aggregates use Spark's state store. Finer-grained state would grow as large as the feed, so it is kept in
a compacted table on shared storage, where each micro-batch reads and rewrites only the affected partitions.
"""
