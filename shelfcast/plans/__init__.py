"""Batch jobs. Each takes a SparkSession and a ``source`` of input tables, and returns a DataFrame.

Jobs that write tables also take a ``target`` directory. If it is omitted, they write to a temporary
directory under ``spark.checkpoint.dir`` that exists for the lifetime of the application.
"""
