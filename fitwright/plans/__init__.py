"""Batch jobs.

Every job takes a SparkSession and ``tables``, the directory of input tables, and returns its result. Jobs that
write data also take ``output``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
