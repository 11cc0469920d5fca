"""Commodity / province names: defaults, normalisation, vocabulary codes.

A bundle's vocabulary is small and fixed, so up to ``LITERAL_MAP_LIMIT``
entries it is inlined as a literal map: the lookup is a per-row expression
with no join and no exchange. A map is searched from its start, so a larger
vocabulary becomes a sorted array for binary search.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from levelcast.functions.lookup import constant, values_before
from levelcast.functions.text import normalize_name
from levelcast.sources.bundles import Bundle

LITERAL_MAP_LIMIT = 2_000


def vocab_map(bundle: Bundle, field: str) -> Column:
    pairs = bundle.vocab.get(field, ())
    if not pairs:
        return F.create_map().cast("map<string,int>")
    return F.create_map(*[x for v, c in pairs for x in (F.lit(v), F.lit(c))])


def code_of(bundle: Bundle, field: str, normalised: Column) -> Column:
    """Vocabulary code of an already normalised name; NULL when unknown."""
    pairs = bundle.vocab.get(field, ())
    if len(pairs) <= LITERAL_MAP_LIMIT:
        return F.try_element_at(vocab_map(bundle, field), normalised)
    # Spark compares strings by their UTF-8 bytes.
    names, codes = zip(*sorted(pairs, key=lambda pair: pair[0].encode()))
    names = constant(names, "array<string>")
    place = values_before(names, len(codes), normalised) - 1
    return F.when(F.get(names, place) == normalised, F.get(constant(codes, "array<int>"), place))


def examples(bundle: Bundle, field: str, n: int = 12) -> Column:
    """The first ``n`` vocabulary values of a field, in code order."""
    return F.array(*[F.lit(v) for v in bundle.values(field)[:n]]).cast("array<string>")


def with_defaults(df: DataFrame, bundle: Bundle, run_date: str) -> DataFrame:
    """Unset komoditas / provinsi take the form defaults ('beras medium',
    'dki jakarta' when in the vocabulary, else its first value); an unset
    tanggal takes the run date. Set values, empty strings included, stay."""
    return df.withColumns({
        "komoditas": F.coalesce(F.col("komoditas"), F.lit(bundle.default_value("komoditas"))),
        "provinsi": F.coalesce(F.col("provinsi"), F.lit(bundle.default_value("provinsi"))),
        "tanggal": F.coalesce(F.col("tanggal"), F.lit(run_date).cast("date")),
    })


def distinct_names(frames: list[DataFrame]) -> DataFrame:
    """(field, raw, normalised) for every distinct non-NULL raw name."""
    out = None
    for df in frames:
        part = (df.select(F.explode(F.array(
                    F.struct(F.lit("komoditas").alias("field"), F.col("komoditas").alias("raw")),
                    F.struct(F.lit("provinsi").alias("field"), F.col("provinsi").alias("raw"))))
                .alias("p"))
                .select("p.*")
                .filter(F.col("raw").isNotNull()))
        out = part if out is None else out.unionByName(part)
    return out.distinct().withColumn("normalised", normalize_name("raw"))
