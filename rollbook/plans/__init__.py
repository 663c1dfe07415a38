"""Batch jobs.

Each module has two levels: composable DataFrame transformations, and job entry points that take
``(spark, data_dir)`` and run those transformations on the tables in a directory. Entry points that
persist output write to ``out``, or to a new directory under ``spark.checkpoint.dir``.
"""
