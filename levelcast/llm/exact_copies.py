"""Removal of exact copies, with a Bloom filter in front of the shuffle.

Texts are equal when they are identical without white space. The first pass
maps every text's hash to one slot of a bit table, shuffles and counts these
slots, one per row, and keeps those that more than one row hits: only their rows
can be copies. The second pass looks each row up in that table; rows in other
slots are unique, and only the possible copies are compared by SHA-256. The bit
table grows with the number of copies. While it is small enough to broadcast,
unique rows stay where they are; beyond that the lookup shuffles all rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from levelcast.llm.common import WHITE_SPACE, measured
from levelcast.session import materialize
from levelcast.sources.tables import read_table

SLOTS_PER_ROW = 32


def normalised(text: Column) -> Column:
    """``text`` without white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), f"[{WHITE_SPACE}]+", "")


def repeated_slots(slots: DataFrame) -> DataFrame:
    """The slots (column ``slot``) that several rows hit, as 64-bit words of a bit table."""
    hit = slots.groupBy("slot").count().where("count > 1")
    bit = F.expr("shiftleft(1L, cast(slot & 63 as int))")
    return measured(hit.groupBy(F.shiftright("slot", 6).alias("word")).agg(
        F.bit_or(bit).alias("bits")))


def split_by_slot(rows: DataFrame, table: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows in a repeated slot, and the others."""
    marked = rows.join(table, F.shiftright(F.col("slot"), 6) == F.col("word"), "left")
    repeated = F.expr("coalesce(getbit(bits, cast(slot & 63 as int)), 0) = 1")
    return tuple(marked.where(x).drop("word", "bits") for x in (repeated, ~repeated))


def _slot(text: Column, rows: int) -> Column:
    return F.pmod(F.xxhash64(text), F.lit(SLOTS_PER_ROW * max(rows, 1)))


def exact_copies(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text) with the document that stays.

    Of equal texts the row with the most characters stays, then the smallest
    doc_id; of rows that repeat both, one. Null texts are empty, and all empty
    texts are equal. Other columns are ignored.
    """
    text = normalised(F.col("text"))
    rows = materialize(docs.select(
        "doc_id", F.sha2(text, 256).alias("text_sha256"),
        F.coalesce(F.char_length("text"), F.lit(0)).alias("chars"),
        F.monotonically_increasing_id().alias("row")))
    rows = rows.withColumn("slot", _slot(F.col("text_sha256"), rows.count()))
    possible, single = split_by_slot(rows, repeated_slots(rows))
    # ~x falls as x rises, so the largest struct has the smallest doc_id.
    # Sent to the rows if small enough, so those of a large group stay where they are.
    best = measured(possible.groupBy("text_sha256").agg(
        F.count("*").alias("group_size"),
        F.max(F.struct("chars", F.bitwise_not("doc_id").alias("doc"),
                       F.bitwise_not("row").alias("row"))).alias("best")))
    copies = possible.join(best, "text_sha256").select(
        "doc_id", F.bitwise_not("best.doc").alias("keep_id"), "group_size",
        (F.bitwise_not("best.row") == F.col("row")).alias("kept"), "text_sha256")
    return single.select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long")
                         .alias("group_size"), F.lit(True).alias("kept"), "text_sha256").union(copies)


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns kept.

    The same rows stay as in :func:`exact_copies`. Rows without a possible
    copy are not shuffled while the bit table is small enough to broadcast;
    beyond that whole rows are, those without a copy too.
    """
    text = normalised(F.col("text"))
    count = docs.count()
    hashes = docs.select(_slot(text, count).alias("slot"))
    rows = docs.select(F.struct("*").alias("doc"), _slot(text, count).alias("slot"))
    possible, single = split_by_slot(rows, repeated_slots(hashes))
    best = possible.groupBy(F.sha2(normalised(F.col("doc.text")), 256)).agg(F.max_by("doc", F.struct(
        F.coalesce(F.char_length("doc.text"), F.lit(0)), F.bitwise_not("doc.doc_id"))).alias("doc"))
    return single.select("doc.*").union(best.select("doc.*"))


def exact_copy_table(spark: SparkSession, base: str) -> DataFrame:
    """Every document with the copy of it that stays."""
    return exact_copies(read_table(spark, base, "documents"))
