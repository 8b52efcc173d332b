"""Named queries over the statistical tables.

Each query is a function ``(spark, tables_folder) -> DataFrame`` that reads
the Parquet tables it needs from the folder and composes the operators.
Several modules also hold plain SQL that states the same result, used by the
tests to check the Spark plans.
"""
