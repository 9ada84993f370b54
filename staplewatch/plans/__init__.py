"""End-to-end jobs over a directory of source tables, each callable as ``job(spark, data_dir)``.

Jobs that write tables accept a ``target`` directory, which defaults to a new one under the
session's checkpoint directory. Each ``*_sql`` module holds DuckDB reference queries for the
matching job module, which the tests compare with the job output.
"""
