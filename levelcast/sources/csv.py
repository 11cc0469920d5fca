"""CSV sinks that read back to the same rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# UTF-8 with one header line; fields holding a comma, quote or line break are
# quoted with doubled quotes; outer spaces are kept; NULL is an empty field
# and an empty string is a quoted empty field; dates are yyyy-MM-dd.
WRITE_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# On reading, an unquoted empty field is NULL and a quoted one ("") is an
# empty string: the parser hands back ``nullValue`` for unquoted empty fields
# only, so it is set to a control character that no written field holds.
READ_OPTIONS = dict(WRITE_OPTIONS, multiLine="true", mode="FAILFAST", nullValue="\u0001")


def write_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as CSV files with a header into folder ``path``."""
    df.write.mode("errorifexists").options(**WRITE_OPTIONS).csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a folder written by :func:`write_csv`, typed by ``schema``."""
    return spark.read.options(**READ_OPTIONS).schema(schema).csv(path)
