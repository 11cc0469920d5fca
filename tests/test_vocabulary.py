"""Vocabularies with many names (made up for the tests)."""

from __future__ import annotations

from types import SimpleNamespace

from pyspark.sql import functions as F

from levelcast.operators.categories import LITERAL_MAP_LIMIT, code_of


def test_large_vocabularies_encode_like_small_ones(spark):
    pairs = tuple((f"{'aé漢🙂'[i % 4]}{i}", i) for i in range(2 * LITERAL_MAP_LIMIT))
    bundle = SimpleNamespace(vocab={"komoditas": pairs})
    asked = [*pairs, ("", None), ("a", None), ("🙂zzz", None), (None, None), ("a1", None)]
    df = spark.createDataFrame(asked, "name string, want int")
    assert df.where(~F.col("want").eqNullSafe(code_of(bundle, "komoditas", F.col("name")))).count() == 0
