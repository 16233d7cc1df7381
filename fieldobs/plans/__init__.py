"""Pipeline entry points. Each module connects sources to operators for one subject area, as jobs and queries.

A *job* is named ``run_...``. It takes input and output paths, writes its result and returns it.
A *query* takes ``(spark, data_dir)``, where ``data_dir`` holds the inputs under their standard names, and returns
a DataFrame. A query that wraps a job writes that job's output to the shared scratch directory.

The ``..._sql`` modules contain DuckDB SQL reference implementations that the tests compare results against.
"""
