"""Ready-made jobs over a folder of Parquet tables.

Every job takes ``(spark, tables)`` where ``tables`` is a folder holding
``<name>.parquet`` tables, and returns a DataFrame. Jobs bind the generic
operators of :mod:`chartframe.operators` to concrete tables and parameters; where a
job's result can be stated in SQL, the SQL sits beside it as a constant (for
testing the job against an independent engine).
"""
