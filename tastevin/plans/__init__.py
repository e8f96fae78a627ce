"""Predefined jobs over the tables in ``tastevin.sources.catalog``.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write results also take
``out_dir`` and overwrite their output there on rerun. If it is omitted, they write to a new
directory under ``spark.checkpoint.dir``.

A module's ``_sql`` counterpart holds equivalent DuckDB reference queries. Tests compare the two.
"""
