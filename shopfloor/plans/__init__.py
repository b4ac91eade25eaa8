"""Ready-made queries: functions of ``(spark, data_dir)`` returning a DataFrame.

Each binds the stored tables in ``data_dir`` to the operators. Where a
query's result can be stated in plain SQL, the module also carries that SQL
(a ``*_SQL`` constant) over views named after the tables; the test suite runs
it in DuckDB and compares.
"""
