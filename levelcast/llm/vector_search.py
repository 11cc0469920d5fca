"""Exact search for the largest inner products, with vectors in buckets of similar length.

An inner product is the product of two lengths and a cosine. So once a query
has k scores, a bucket of vectors that are all short needs a high cosine to
matter, and many buckets drop out on their length alone. Within a bucket the
same threshold picks the cheaper bound: length, when the lengths differ more
than the directions, or else a few coordinates, where the rest of both vectors
can add no more than the product of their remaining lengths. What survives is
multiplied out.

Queries come in blocks. The first bucket gives every query a threshold to
start from; then every block visits every bucket, and only the best k per query
and bucket leave a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from levelcast.session import materialize
from levelcast.sources.tables import read_table

BLOCK_ROWS = 8192    # vectors of a bucket, and queries of a block
AT_ONCE = 256        # queries multiplied with a bucket at a time
COORDINATES = 8      # leading coordinates of a query that the coordinate bound uses

SCORES = "query_id long, vec_id long, score long"


def _top(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties to the smaller id."""
    if len(scores) > 4 * k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        at = np.flatnonzero(scores >= least)
        return at[np.lexsort([ids[at], -scores[at]])[:k]]
    return np.lexsort([ids, -scores])[:k]


def _within(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """All inner products; floating point is used while it is exact."""
    most = (np.linalg.norm(queries, axis=1).max(initial=0)
            * np.linalg.norm(vectors, axis=1).max(initial=0))
    if most < 2 ** 52:
        return (queries.astype(np.float64) @ vectors.astype(np.float64).T).astype(np.int64)
    return queries @ vectors.T


def search_bucket(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray,
                  vectors: np.ndarray, least: np.ndarray, k: int) -> Iterator[tuple]:
    """The k best (query, vector, score) per query with scores of ``least`` or more.

    A vector is never compared with a query of the same id.
    """
    lengths, wanted = np.linalg.norm(vectors, axis=1), np.linalg.norm(queries, axis=1)
    with np.errstate(divide="ignore", invalid="ignore"):
        cosine = np.where(least > -np.inf, least / (wanted * lengths.max(initial=0)), -np.inf)
    # A cosine cannot exceed 1; the margin covers rounding.
    open_ = np.flatnonzero(~(cosine > 1 + 1e-9))
    spread = lengths.min(initial=np.inf) / max(lengths.max(initial=0), 1e-300)
    plain = cosine[open_] <= max(0.5, spread - 0.5)
    everyone = np.arange(len(ids))
    for some in np.array_split(open_[plain], plain.sum() // AT_ONCE + 1):
        for q, scores in zip(some, _within(queries[some], vectors)):
            yield from _best(q, scores, everyone, query_ids, ids, least, k)
    for q in open_[~plain]:
        if cosine[q] > spread:      # the shorter vectors cannot reach the threshold
            near = np.flatnonzero(lengths * wanted[q] * (1 + 1e-9) >= least[q])
        else:                       # bound by the query's largest coordinates
            lead = np.argsort(-np.abs(queries[q]))[:COORDINATES]
            part = vectors[:, lead].astype(np.float64)
            rest = np.sqrt(np.maximum(lengths ** 2 - (part ** 2).sum(1), 0)) * np.sqrt(
                max(wanted[q] ** 2 - (queries[q, lead].astype(np.float64) ** 2).sum(), 0))
            near = np.flatnonzero((part @ queries[q, lead] + rest) * (1 + 1e-9) + 1e-6 >= least[q])
        yield from _best(q, _within(queries[q:q + 1], vectors[near])[0], near, query_ids, ids, least, k)


def _best(q, scores, near, query_ids, ids, least, k) -> Iterator[tuple]:
    keep = (scores >= least[q]) & (ids[near] != query_ids[q])
    scores, near = scores[keep], near[keep]
    for i in _top(scores, ids[near], k):
        yield int(query_ids[q]), int(ids[near[i]]), int(scores[i])


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    vectors = table.column("vector").combine_chunks()
    return table.column("vec_id").to_numpy(), vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _search(rows: DataFrame, queries: DataFrame, buckets: list, blocks: int, k: int) -> DataFrame:
    """The k best per query and bucket, for queries with a threshold ``least``."""
    def pair(found: pa.Table, asked: pa.Table) -> pa.Table:
        best = []
        if found.num_rows and asked.num_rows:
            query_ids, wanted = _matrix(asked)
            least = asked.column("least").cast(pa.float64()).fill_null(-np.inf).to_numpy()
            best = list(search_bucket(query_ids, wanted, *_matrix(found), least, k))
        columns = zip(*best) if best else ([], [], [])
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])

    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    keys = F.explode(F.array(*(F.struct(*map(F.lit, b)) for b in buckets)))
    left = rows.select("vec_id", "vector", "size", "band", "part", every_block.alias("block"))
    right = queries.select("vec_id", "vector", "least", "block", F.size("vector").alias("own"),
                           keys.alias("key")).where("own = key.col1").select(
        "vec_id", "vector", "least", F.col("key.col1").alias("size"), F.col("key.col2").alias("band"),
        F.col("key.col3").alias("part"), "block")
    names = ("size", "band", "part", "block")
    # New names for the same columns, since both sides may come from one table.
    left, right = (side.select(*(F.col(c).alias(c) for c in side.columns)) for side in (left, right))
    return left.groupBy(*names).cogroup(right.groupBy(*names)).applyInArrow(pair, SCORES)


def top_products(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The k highest inner products of each query with all other vectors.

    ``vectors`` has vec_id and ``vector``, an array of whole numbers;
    ``is_query`` is a condition on vec_id that picks the queries. Equal scores
    rank by vec_id. Only vectors with as many components as the query compare.
    Null vectors and ids take no part, and repeated rows count once. Returns
    query_id, rank, vec_id and score, with fewer than k rows if there are no more.
    """
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    rows = materialize(vectors.where("vector is not null and vec_id is not null").select(
        "vec_id", "vector").distinct().select(
        "vec_id", "vector", F.size("vector").alias("size"),
        F.floor(F.log1p(length) * 10).cast("int").alias("band")))
    # Bands are steps of a tenth in length: a few, however many vectors there are.
    sizes = rows.groupBy("size", "band").count().orderBy(F.desc("band"), "size").collect()
    wanted = rows.where(is_query)
    blocks = -(-wanted.count() // BLOCK_ROWS)
    if not blocks:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    parts = {(r["size"], r["band"]): -(-r["count"] // BLOCK_ROWS) for r in sizes}
    count = F.create_map(*(F.lit(x) for (size, band), n in parts.items() for x in (f"{size} {band}", n)))
    rows = rows.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.element_at(
        count, F.concat_ws(" ", "size", "band"))).cast("int"))
    queries = wanted.select("vec_id", "vector", F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
                            .cast("int").alias("block"))
    buckets = [(size, band, part) for (size, band), n in parts.items() for part in range(n)]
    first = {b[0]: b for b in reversed(buckets)}
    seed = rows.where(F.concat_ws(" ", "size", "band", "part").isin(
        [" ".join(map(str, b)) for b in first.values()]))
    start = _search(seed, queries.withColumn("least", F.lit(None).cast("long")), list(first.values()),
                    blocks, k).groupBy(F.col("query_id").alias("vec_id")).agg(
        F.when(F.count("*") >= k, F.min("score")).alias("least"))
    best = _search(rows, queries.join(start, "vec_id", "left"), buckets, blocks, k)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """``vector`` times ``scale``, rounded down; null if a component is null or not finite."""
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The five largest inner products of every fiftieth embedding with all others."""
    vectors = read_table(spark, base, "embeddings").select(
        "vec_id", whole_numbers(F.col("embedding")).alias("vector"))
    return top_products(vectors, F.col("vec_id") % 50 == 0)
