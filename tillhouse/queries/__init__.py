"""Jobs and reports, each exposed as a function of ``(spark, data_dir)`` that returns a DataFrame.

``data_dir`` is a read-only directory of the Parquet tables listed in ``tillhouse.schemas.TABLES``.
Jobs that write data run in the cluster's scratch directory: archived files are landed there, the
warehouse is copied there, and the result is read back from the job's output.

Each module has a matching ``<module>_sql.py`` with equivalent DuckDB SQL queries for the tests.
"""
