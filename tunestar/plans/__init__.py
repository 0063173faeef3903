"""Table builders, reports and batch pipelines composed from the operators.

Each public query function takes ``(spark, tables_root)``, reads the raw
tables under that folder and returns a DataFrame.  Builders that take
DataFrames are exposed next to them so pipelines can reuse them.
"""
