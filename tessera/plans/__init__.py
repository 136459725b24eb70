"""The analyses, one module per subject area.

Every module offers DataFrame-level functions (taking input DataFrames) and,
for each analysis, a function of ``(spark, base)`` that reads the tables from
the dataset folder ``base`` and returns the result DataFrame.  Where plain SQL
states the result, the module also holds that SQL as a constant, written for
DuckDB over views named after the tables; the tests compare both.
"""
