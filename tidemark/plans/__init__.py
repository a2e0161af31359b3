"""Named jobs over a folder of stored tables.

Every job is a function ``(spark, folder, **parameters) -> DataFrame`` that
reads the tables it needs from ``folder`` and composes the operators. Where a
job's result can be stated in SQL, the statement sits beside it as a module
constant named for what it computes; the tests run it on DuckDB and compare.
"""
