"""Batch jobs.

Every job is a function that takes ``(spark, data_dir)`` and returns a DataFrame; other settings are keyword
arguments. Jobs that write data take an ``output`` directory, which defaults to a new directory on the cluster's
shared storage.
"""
