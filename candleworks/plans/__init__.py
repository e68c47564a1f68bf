"""Predefined queries over a directory of input tables.

Each query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that write output take an
optional ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. They assume the input is
complete: rerunning one with the same ``out_dir`` resumes an interrupted run. If rows were added in the meantime, the
query ingests them, quarantines them or refuses to run, but never silently skips them. For continuously growing input,
use the jobs in ``candleworks.streaming`` and ``candleworks.jobs``.

Each query group has a ``*_sql`` module with equivalent DuckDB SQL, and the tests compare the results of the two.
"""
