"""Batch jobs, grouped by subject.

A job is a function of `(spark, data_dir)` that reads the source tables in `data_dir` and returns a
DataFrame. Jobs that write output also take `lake_dir`. Most jobs wrap a DataFrame transformation,
which can also be applied to a persisted silver layer or any other source.
"""
