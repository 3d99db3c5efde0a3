"""Ready-made queries. Each takes a session and a data folder that holds tables as ``<name>.parquet``.

A query that runs a job gives it a new workspace in the session's shared folder, and so leaves the data folder
untouched. Beside a module ``x`` lies ``x_sql``, which states the same results as plain single-machine SQL for
DuckDB; the tests compare the two.
"""
