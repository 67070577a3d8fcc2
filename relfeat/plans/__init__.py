"""Jobs over the ad-serving tables: each reads the tables under a base path and returns a DataFrame.

Every job function takes ``(spark, base)``, where ``base`` is the folder holding one
Parquet file per table.  Jobs whose result can be stated exactly have a reference
SQL text beside them (a ``*_SQL`` constant, written for DuckDB over views named like
the tables), used by the tests.
"""
