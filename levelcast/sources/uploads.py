"""Uploaded CSV files stored one text line per row.

``upload_lines(upload_id, line_no, line)``: line 0 is the file's header, data
lines follow. Files differ in their columns, so a line is parsed into an
array of fields and paired with its file's header as a map
``header name -> field text``. All parsing is Spark SQL string functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from levelcast import schema

# A comma and the field after it; commas between double quotes belong to the
# field. Possessive repeats never step back, so a line takes linear time.
FIELD = r',((?:[^",]++|"[^"]*+"?)*+)'

# Field texts read as missing, matched exactly and untrimmed (the default NA
# spellings of common CSV readers).
NULL_TOKENS = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
               "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
               "nan", "null"]


def unquote(field: Column) -> Column:
    """A quoted field loses its outer quotes; doubled quotes become one."""
    inner = F.regexp_replace(field.substr(F.lit(2), F.length(field) - 2), '""', '"')
    return F.when(field.rlike(r'(?s)^".*"\z'), inner).otherwise(field)


def split_fields(line: Column) -> Column:
    """array<string> of the line's fields, unquoted; spaces are kept."""
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD), F.lit(1)), unquote)


def null_token(field: Column) -> Column:
    """NULL for a null token, else the field unchanged."""
    return F.when(field.isin(NULL_TOKENS), F.lit(None).cast("string")).otherwise(field)


def headers(lines: DataFrame) -> DataFrame:
    """One row per file: its header names and header-level facts.

    ``duplicate_header`` is true when two names are equal ignoring case;
    ``date_column`` is the first of tanggal, Tanggal, date, Date present.
    """
    h = (lines.filter(F.col("line_no") == 0)
         .select("upload_id", split_fields(F.col("line")).alias("header")))
    lowered = F.transform(F.col("header"), F.lower)
    date_col = F.coalesce(*[F.when(F.array_contains("header", F.lit(c)), F.lit(c))
                            for c in schema.DATE_COLUMNS])
    return h.select("upload_id", "header",
                    (F.size(F.array_distinct(lowered)) < F.size("header")).alias("duplicate_header"),
                    date_col.alias("date_column"))


def field_map(header: Column, values: Column) -> Column:
    """header name -> field text; null tokens and missing trailing fields are
    NULL, fields beyond the header are dropped.

    ``values`` should be a column reference: the lambda only sees array
    elements, so the split is never re-evaluated per field.
    """
    mapped = F.transform(values, null_token)
    missing = F.greatest(F.size(header) - F.size(values), F.lit(0))
    padded = F.concat(mapped, F.array_repeat(F.lit(None).cast("string"), missing))
    return F.map_from_arrays(header, F.slice(padded, 1, F.size(header)))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Data lines of files whose header has no case-duplicate names, as
    ``(upload_id, line_no, fields, header, date_column)``.

    The header table has one small row per file; the join is planned by
    adaptive execution, which broadcasts it when its measured size allows and
    splits a skewed file otherwise.
    """
    h = headers(lines).filter(~F.col("duplicate_header"))
    data = lines.filter(F.col("line_no") > 0)
    return (data.join(h, "upload_id")
            .select("upload_id", "line_no", "header", "date_column",
                    split_fields(F.col("line")).alias("_values"))
            .select("upload_id", "line_no",
                    field_map(F.col("header"), F.col("_values")).alias("fields"),
                    "header", "date_column"))


def field(name: str | Column) -> Column:
    """The text of a named field of the current line (NULL when absent)."""
    key = F.lit(name) if isinstance(name, str) else name
    return F.try_element_at(F.col("fields"), key)


def csv_escape(text: Column) -> Column:
    """A CSV field: quoted, with doubled quotes, when it holds a comma, a
    quote or a line break; NULL becomes empty."""
    needs = text.rlike('[,"\\r\\n]')
    quoted = F.concat(F.lit('"'), F.regexp_replace(text, '"', '""'), F.lit('"'))
    return F.coalesce(F.when(needs, quoted).otherwise(text), F.lit(""))
