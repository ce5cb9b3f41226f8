"""The jobs: each takes input DataFrames and returns a result DataFrame.

Every module also offers ``<job>_in(spark, tables_dir)`` variants that read the
input tables from a tables folder (see :mod:`ratelens.sources.tables`).
"""
