"""Scans of the stored tables with their fixed schemas, batch or streaming."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barsmith.schemas import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one stored table; filters and column choices reach the Parquet reader."""
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def read_table_stream(spark: SparkSession, tables_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a stored table as a stream of files in arrival order.

    The file source needs a folder or a pattern; a table stored as one file is
    named by a pattern that matches exactly that file.
    """
    path = table_path(tables_dir, name)
    if _is_file(spark, path):
        head, last = path[:-1], path[-1]
        path = f"{head}[{last}]"
    return read_stream(spark, path, TABLE_SCHEMAS[name], max_files_per_trigger)


def read_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
