"""Batch jobs. Each takes a SparkSession and the raw extract directory, and returns a DataFrame.

Jobs that write tables also take a ``warehouse_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. A ``.sql`` file next to a job defines the same result in plain SQL.
"""
