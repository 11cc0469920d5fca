"""Inserts, updates and deletes applied to the request table.

Per request_id the edit with the latest edited_at wins, ties going to the
larger edit_id. The winner is a ``max`` over a struct that leads with
(edited_at, edit_id), so a request edited many times collapses during the
map-side partial aggregation. Winners are then full-outer-joined with the
de-duplicated requests on request_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levelcast import schema


def winning_edits(edits: DataFrame) -> DataFrame:
    """One row per request_id: the winning edit's op, time and values."""
    payload = F.struct("edited_at", "edit_id", "op", *schema.EDIT_VALUE_COLUMNS)
    return (edits.groupBy("request_id").agg(F.max(payload).alias("w"))
            .select("request_id", "w.*"))


def apply_edits(requests: DataFrame, edits: DataFrame) -> DataFrame:
    """The edited request table: a winning delete removes the request (also
    when it did not exist); a winning upsert replaces mode, names, date and
    the 14 numbers, keeping submitted_at of an existing request and taking
    edited_at for a new one; requests without edits stay unchanged."""
    w = winning_edits(edits)
    joined = requests.alias("r").join(w.alias("e"), "request_id", "full_outer")
    upsert = F.col("e.op") == "upsert"
    cols = [F.col("request_id"),
            F.when(upsert, F.coalesce(F.col("r.submitted_at"), F.col("e.edited_at")))
             .otherwise(F.col("r.submitted_at")).alias("submitted_at")]
    for c in schema.EDIT_VALUE_COLUMNS:
        cols.append(F.when(upsert, F.col(f"e.{c}")).otherwise(F.col(f"r.{c}")).alias(c))
    kept = F.col("e.op").isNull() | upsert
    return joined.filter(kept).select(*cols)
