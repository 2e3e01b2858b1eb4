"""Batch jobs.

Each job takes a SparkSession and the source table directory, and returns a DataFrame. Jobs that
depend on the run date take a ``calendar``. Jobs that write output take an ``output_dir``, which
defaults to a new directory under ``spark.checkpoint.dir``.

Where a result can be specified exactly, a ``.sql`` file named after the job sits next to its module
with a DuckDB reference query, and the tests compare the two results.
"""
