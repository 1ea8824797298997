"""Whole jobs over the shop's stored feeds, one module per feed.

Each job is a function ``(spark, tables_dir, ...) -> DataFrame`` that reads
the feeds it needs from ``tables_dir`` and returns its result table. Where a
job's result can also be stated in plain SQL, the module keeps that SQL next
to the job as a constant; the tests run it on DuckDB and compare.
"""
