"""Query entry points for all library outputs. Each takes a Spark session and the raw table directory.

Queries that publish output write it to a new directory under ``spark.checkpoint.dir``. To customize
the directory or settings, create a ``Study`` and call the underlying job or plan directly.
"""
