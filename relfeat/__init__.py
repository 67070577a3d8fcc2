"""relfeat: feature engineering and binary classification over related, time-stamped tables.

Every operator is a plain ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, joins, aggregates and windows, so that Catalyst can prune columns, push
filters into the Parquet scans and plan shuffles.  Fitted state (count tables,
vocabularies, models) is kept as DataFrames or small model objects.
"""

__version__ = "0.1.0"
