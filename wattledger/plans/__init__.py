"""Runnable queries and batch jobs.

Each takes a SparkSession and ``source``, the input table directory, and returns a DataFrame. Jobs
also take ``target``, the output directory, and return the data they wrote. If ``target`` is
omitted, they write to a scratch directory that exists for the lifetime of the Spark application.
"""
