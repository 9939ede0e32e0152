"""Named queries over a dataset directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

A *trip* is a row in a service's table with non-null pickup and dropoff zones and timestamps, and a
fare that is neither null nor NaN. Trips are not deduplicated. Queries that write output use a new
directory under ``spark.checkpoint.dir``; the jobs they call take their directories as arguments.

Each module has a ``*_sql.py`` counterpart with independent reference queries in DuckDB SQL.
"""
