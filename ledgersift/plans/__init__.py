"""Named queries over a data directory.

Each query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that also write results
take an optional ``output`` directory, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
