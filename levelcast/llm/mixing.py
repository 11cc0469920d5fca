"""Mixing sources to target weights.

Every document has a fixed hash. A source's share is met by taking the
documents whose hash lies below a threshold, so a smaller mix is part of a
larger one and nothing is sorted. The threshold comes from histograms: sizes
are summed by source and hash range, the range in which the target is reached
is found, and only that range is summed again in finer steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from levelcast.llm.common import WHITE_SPACE, measured
from levelcast.session import materialize
from levelcast.sources.tables import read_table

HASH_BITS = 60
# Bits of the hash that each histogram resolves; the last sums single hashes.
LEVELS = (12, 12, 36)


def source_targets(totals: DataFrame, weights: tuple[int, ...], share: float,
                   most: float) -> DataFrame:
    """Add ``target`` to one row per source with its ``source_size``.

    Sources take ``weights`` in turn, by code point with null last. Together
    they get ``share`` times all sizes by weight. No target exceeds ``most``
    times the source's size; the excess goes to the others by weight.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)),
                          ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    cap = most * F.col("source_size")
    # Sources fill up in order of cap per weight. Those before the first source
    # that stays below its cap are full; the rest share what is left.
    filled = Window.orderBy("ratio", "source").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    rows = totals.select("source", "source_size", weight.alias("weight"), cap.alias("cap"),
                         (cap / weight).alias("ratio"))
    before, weight_before = (F.coalesce(F.sum(c).over(filled), F.lit(0)) for c in ("cap", "weight"))
    level = ((share * F.sum("source_size").over(everything) - before)
             / (F.sum("weight").over(everything) - weight_before))
    rows = rows.withColumn("level", level)
    open_level = F.max(F.when(F.col("level") < F.col("ratio"), F.col("level"))).over(everything)
    return rows.select("source", "source_size", F.least(
        F.col("cap"), F.coalesce(open_level * F.col("weight"), F.col("cap"))).alias("target"))


def hash_thresholds(rows: DataFrame, budgets: DataFrame) -> DataFrame:
    """Per source the hash below which its rows' sizes sum closest to its budget.

    ``rows`` has source, size and hash (``HASH_BITS`` bits), ``budgets`` one
    row per source with its ``budget``, at most the source's size.
    """
    found = budgets.select("source", "budget", F.lit(0).cast("long").alias("prefix"))
    left = HASH_BITS
    for bits in LEVELS:
        seen, left = left, left - bits
        own = found.select(F.col("source").alias("own"), "budget", "prefix")
        inside = rows.join(own, F.col("source").eqNullSafe(F.col("own"))
                           & (F.shiftright("hash", seen) == F.col("prefix")))
        summed = inside.groupBy("source", "budget", F.shiftright("hash", left).alias("bucket")).agg(
            F.sum("size").alias("size"))
        up_to = F.sum("size").over(Window.partitionBy("source").orderBy("bucket"))
        summed = summed.withColumn("over", up_to - F.col("budget"))
        # The boundary is the first range that exceeds the budget. A single
        # hash at the boundary is taken if that comes closer.
        reached = F.col("over") > (0 if left else F.col("size") / 2)
        found = measured(summed.groupBy("source").agg(
            F.coalesce(F.min(F.when(reached, F.struct(
                "bucket", (F.col("size") - F.col("over")).alias("budget")))),
                F.struct((F.max("bucket") + 1).alias("bucket"), F.lit(0.0).alias("budget"))).alias("at"))
            .select("source", F.col("at.budget").alias("budget"), F.col("at.bucket").alias("prefix")))
    return found.select("source", F.col("prefix").alias("threshold"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5,
                most: float = 2.0) -> tuple[DataFrame, DataFrame]:
    """How often each document of ``docs`` (doc_id, text, source) enters the mix.

    Returns one row per document (doc_id, source, hash, size in words) and one
    row per source (source, source_size, target, and ``copies`` and
    ``threshold``): a document is taken ``copies`` times, and once more if its
    hash is below the threshold. Null texts have size 0. Rows that repeat a
    doc_id with the same size are taken together. Other columns are ignored.
    """
    rows = materialize(docs.select("doc_id", "source", *_size_and_hash()))
    totals = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    copies = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    targets = measured(source_targets(totals, weights, share, most).withColumn("copies", copies))
    extra = F.col("target") - F.col("copies") * F.col("source_size")
    thresholds = hash_thresholds(rows, targets.select("source", extra.alias("budget")))
    own = thresholds.select(F.col("source").alias("own"), "threshold")
    return rows, measured(targets.join(own, F.col("source").eqNullSafe(F.col("own")), "left").select(
        "source", "source_size", "target", "copies",
        F.coalesce("threshold", F.lit(0)).alias("threshold")))


def _size_and_hash():
    size = F.coalesce(F.regexp_count("text", F.lit(f"[^{WHITE_SPACE}]+")), F.lit(0)).cast("long")
    return size.alias("size"), F.shiftrightunsigned(F.xxhash64("doc_id", size), 64 - HASH_BITS).alias("hash")


TIMES = "copies + if(hash < threshold, 1, 0)"


def take_mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: ``docs`` with each row as often as the mix takes it."""
    _, sources = mix_sources(docs, **options)
    sources = sources.select(F.col("source").alias("own"), "copies", "threshold")
    rows = docs.select(F.struct("*").alias("doc"), F.col("source").alias("of"), *_size_and_hash())
    taken = rows.join(sources, F.col("of").eqNullSafe(F.col("own"))).select(
        "doc", F.expr(f"array_repeat(0, cast({TIMES} as int))").alias("times"))
    return taken.select("doc", F.explode("times")).select("doc.*")


def mixed_source_table(spark: SparkSession, base: str) -> DataFrame:
    """Words that a 150 % mix takes of every document, sources weighted 5, 2, 1 in turn."""
    rows, sources = mix_sources(read_table(spark, base, "documents"))
    sources = sources.withColumnRenamed("source", "own")
    return rows.join(sources, F.col("source").eqNullSafe(F.col("own"))).select(
        "doc_id", "size", "source_size", "target", F.expr(f"size * ({TIMES})").alias("taken"))
