"""Runnable jobs. Each takes a SparkSession and a directory of input tables and returns a DataFrame.

Jobs that write output accept ``output_dir``. If it is omitted, they write to a new scratch directory
that exists for the lifetime of the Spark application.
"""
