"""Streaming reads of the declared tables.

A table is either one Parquet file or a folder of Parquet files that keeps
receiving new files.  The file stream source needs a folder, so a single file is
read through its parent folder with a filter on the file name.  Files are taken in
modification order, so a landing folder that receives files in logging order is
read in that order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from relfeat.sources.tables import SCHEMAS, table_path


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def parquet_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over the Parquet file or folder ``path`` with a fixed schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_dir(spark, path):
        return reader.parquet(path)
    parent, _, name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(parent or ".")


def table_stream(spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The declared table ``name`` under ``base`` as a stream."""
    return parquet_stream(spark, table_path(base, name), SCHEMAS[name], max_files_per_trigger)
