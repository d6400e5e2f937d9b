"""Batch jobs.

Each job takes a SparkSession and a data directory and returns a DataFrame. Jobs that write files
also accept ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
