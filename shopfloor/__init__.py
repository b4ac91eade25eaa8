"""shopfloor: production-job analytics on Spark DataFrames.

Operators take and return DataFrames and use Spark's built-in expressions, so
Catalyst plans them and the same code runs on a laptop or a cluster.

- ``shopfloor.sources``: readers for the job tables, the CSV landing zone and
  the report-table writer.
- ``shopfloor.functions``: column expressions shared by the operators
  (durations, exact half-even rounding, efficiency bands, regression terms).
- ``shopfloor.operators``: the analytics themselves, ``DataFrame -> DataFrame``.
- ``shopfloor.streaming``: Structured Streaming and incremental jobs.
- ``shopfloor.plans``: ready-made queries of ``(spark, data_dir)`` that bind the
  stored tables to the operators.
"""

__version__ = "0.1.0"
