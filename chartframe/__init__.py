"""chartframe: profile, chart-query and cube jobs over folders of tabular data, on Spark.

Subpackages:
  functions  Column expressions shared by every job (keys, rounding, text rules).
  operators  DataFrame -> DataFrame operators: filters, measures, views, cube, profile,
             recommender and insight facts.
  sources    Readers and repairs for raw inputs: folder listings, delimited text lines,
             JSON lines, spreadsheet cells.
  sinks      Writers: view rows, cube folders, manifests, spreadsheet-safe CSV.
  plans      Whole runs: inspect a folder, build a dashboard from a plan.
  streaming  Incremental versions of the jobs for data that keeps arriving.
  jobs       Ready-made jobs over a folder of Parquet tables, one per named query.
"""

__version__ = "0.1.0"
