"""Batch jobs.

A job is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output
also take an ``out_dir`` and never modify ``data_dir``. The transformation logic lives in
source-independent DataFrame functions alongside each job.

Where a job can be expressed in plain SQL, a ``.sql`` file of the same name holds a reference query.
It targets DuckDB and is not tuned for scale. The tests verify the job's output against it.
"""
