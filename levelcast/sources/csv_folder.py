"""A folder of CSV files, read as records however large the files are.

A quoted field may hold line breaks, so whether a line starts a record depends on
the quotes before it in its file. Files are read in blocks like any text. Each
block's quotes and records are counted first; with the counts of the blocks before,
a line's place in its file is known from its own block. So no task holds a whole
file, and a large file is read by many.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

UNCLOSED_QUOTE = "unclosed_quote"
NO_HEADER = "missing_feature"


def _places(folder_lines: DataFrame) -> DataFrame:
    """Lines with ``opens``, whether a record starts there, and ``record``, its number in the file from 0.

    Blank lines between records, and files with an odd number of quotes, have no record.
    """
    lines = folder_lines.withColumn("quotes", F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit(""))))
    before = Window.partitionBy("file", "block").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    lines = lines.withColumn("odd_before", F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2)
    filled = (~F.col("line").rlike(r"^[ \t]*\r?$")).cast("long")
    # Whether a line opens a record depends on the blocks before, so both cases are counted.
    opens = {odd: F.when(F.col("odd_before") == odd, filled).otherwise(0) for odd in (0, 1)}
    blocks = lines.groupBy("file", "block").agg(
        F.sum("quotes").alias("quotes"), *(F.sum(opens[odd]).alias(f"records{odd}") for odd in (0, 1)))
    file_order = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("odd", F.coalesce(F.sum("quotes").over(file_order), F.lit(0)) % 2).withColumn(
        "records", F.when(F.col("odd") == 0, F.col("records0")).otherwise(F.col("records1"))).select(
        "file", "block", "odd", F.coalesce(F.sum("records").over(file_order), F.lit(0)).alias("earlier"),
        (F.sum("quotes").over(Window.partitionBy("file")) % 2 == 1).alias("unclosed"))
    so_far = Window.partitionBy("file", "block").orderBy("at")
    return lines.join(blocks, ["file", "block"]).withColumn(
        "opens", F.when(F.col("odd_before") == F.col("odd"), filled).otherwise(0)).withColumn(
        "record", F.col("earlier") + F.sum("opens").over(so_far) - 1).withColumn(
        "inside", F.col("odd_before") != F.col("odd"))


def read_records(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The records of all files in ``folder``, and the files that cannot be read as records.

    Records are (upload_id, line_no, line): the file's name, the record's number, 0 for
    the header, and its text without the line end. Failed files are (upload_id, reason).
    Line ends may be LF or CRLF; a byte order mark and blank lines are skipped.
    """
    lines = spark.read.option("lineSep", "\n").text(folder).select(
        F.col("_metadata.file_name").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"), F.col("value").alias("line"))
    lines = lines.withColumn("line", F.when(F.col("block") == 0, F.regexp_replace("line", "^﻿", "")).otherwise(
        F.col("line")))
    placed = _places(lines)
    pieces = placed.where("not unclosed and (opens = 1 or inside)").groupBy("file", "record").agg(
        F.array_sort(F.collect_list(F.struct("block", "at", "line"))).alias("lines"))
    records = pieces.select(
        F.col("file").alias("upload_id"), F.col("record").cast("int").alias("line_no"),
        F.regexp_replace(F.array_join("lines.line", "\n"), r"\r\z", "").alias("line"))
    # Spark's readers pass over empty files.
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    listed = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(place)
    empty = spark.createDataFrame([(f.getPath().getName(), NO_HEADER) for f in listed if f.isFile() and not f.getLen()],
                                  "upload_id string, reason string")
    unclosed = placed.where("unclosed").select(
        F.col("file").alias("upload_id"), F.lit(UNCLOSED_QUOTE).alias("reason")).distinct()
    return records, unclosed.union(empty)
