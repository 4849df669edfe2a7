"""Built-in jobs and reports over a data folder. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Jobs that write output also take a ``target`` folder, which defaults to a new folder under
``spark.checkpoint.dir``.

Each constant ending in ``_SQL`` is a DuckDB reference query for the function above it and is not optimized for
scale. The tests compare the results of the two.
"""
