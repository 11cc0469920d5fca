"""Reading the input tables by name from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` below ``base``; projections and filters applied
    later are pushed into the Parquet scan by Catalyst."""
    return spark.read.parquet(table_path(base, name))


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is anything at ``path``, on any Hadoop-compatible file system."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on any Hadoop-compatible file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def stream_table(spark: SparkSession, base: str, name: str, max_files: int | None = None,
                 path: str | None = None) -> DataFrame:
    """Read table ``name`` as a file stream with the table's own schema.

    A table stored as a folder of Parquet files streams new files as they
    land; a table stored as one file is picked from its parent folder by a
    file-name filter, since a stream source must name a folder.
    """
    src = path or table_path(base, name)
    schema = spark.read.parquet(src).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if is_directory(spark, src):
        return reader.parquet(src)
    parent, _, file_name = src.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", file_name).parquet(parent)
