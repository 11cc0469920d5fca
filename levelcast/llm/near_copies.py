"""Near copies: documents whose sets of word shingles overlap by 80 % or more.

1. Every text becomes a set of hashed shingles. Documents with equal sets form
   one class, so copies cost nothing further.
2. MinHash signatures are cut into bands. Classes that agree in a band are
   candidates; each is first compared with one class of its band only.
3. Candidates are compared by signature in batches. After each batch the chance
   that the true similarity reaches the threshold is known (a Beta posterior),
   and pairs below ``MISS`` are dropped.
4. Survivors are confirmed on the full sets of shingles, and confirmed links are
   joined to components.
5. Bands that still hold several components are compared in full, in blocks
   inside the tasks, so no link is lost for lack of a common partner. Only
   confirmed links leave a task, never the pairs of a group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levelcast.llm.common import measured, mix64, returning_memory, text_blocks, word_hashes
from levelcast.llm.components import components
from levelcast.session import materialize
from levelcast.sources.tables import read_table

BAND_ROWS, BANDS = 4, 24          # finds a pair of similarity 0.8 but for 3 in a million
HASHES = BAND_ROWS * BANDS
BATCH = 16                        # hashes compared at a time
MISS = 1e-4                       # chance of a wanted similarity below which a pair is dropped
BLOCK_ROWS = 1024                 # classes of a band compared at a time

_FACTORS = mix64(np.arange(1, HASHES + 1, dtype=np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)) | np.uint64(1)


def shingle_sets(texts: list[bytes], words: int) -> list[np.ndarray]:
    """The distinct hashed ``words``-word shingles of each text, in order.

    A text of fewer words has one shingle, one without words has none.
    """
    hashes, counts = word_hashes(texts)
    last = len(hashes) - words + 1
    joined = np.zeros(max(last, 0), np.uint64)
    for i in range(words if last > 0 else 0):
        joined = mix64(joined + hashes[i:i + last])
    out, start = [], 0
    for n in counts:
        if n >= words:
            out.append(np.unique(joined[start:start + n - words + 1]))
        else:
            short = np.array([n], np.uint64)
            for h in hashes[start:start + n]:
                short = mix64(short + h)
            out.append(short[:n])
        start += n
    return out


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """MinHash signatures (32 bits per hash) of sets that are not empty."""
    values, starts = np.concatenate(sets), np.cumsum([0, *map(len, sets[:-1])])
    out = np.empty((len(sets), HASHES), np.uint32)
    for i, factor in enumerate(_FACTORS):
        out[:, i] = np.minimum.reduceat(mix_high(values, factor), starts)
    return out


def mix_high(values: np.ndarray, factor: np.uint64) -> np.ndarray:
    return (values * factor >> np.uint64(32)).astype(np.uint32)


def least_matches(threshold: float) -> np.ndarray:
    """For each batch, the matches below which a pair is dropped.

    With an even prior, the similarity after m matches in n hashes exceeds the
    threshold with the chance that n + 1 draws at the threshold give at most m.
    """
    out = []
    for n in range(BATCH, HASHES + 1, BATCH):
        chance = np.cumsum([math.comb(n + 1, m) * threshold ** m * (1 - threshold) ** (n + 1 - m)
                            for m in range(n + 1)])
        out.append(int(np.searchsorted(chance, MISS)))
    return np.array(out)


def plausible(a: np.ndarray, b: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of signature rows that pass every batch, and their matches."""
    alive, matches = np.arange(len(a)), np.zeros(len(a), np.int64)
    for i, needed in enumerate(least):
        part = slice(i * BATCH, (i + 1) * BATCH)
        matches[alive] += (a[alive, part] == b[alive, part]).sum(1)
        alive = alive[matches[alive] >= needed]
    return alive, matches[alive]


def _unpack(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(-1, HASHES)


def hash_documents(docs: DataFrame, words: int) -> DataFrame:
    """Per document: row (a hash of id and text), size and key of its set, signature."""
    @returning_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, limit=1 << 20):
            sets = shingle_sets(block.column("text").cast(pa.binary()).fill_null(b"").to_pylist(), words)
            full = [i for i, s in enumerate(sets) if len(s)]
            keys, signs = [None] * len(sets), [None] * len(sets)
            if full:
                for i, sign in zip(full, signatures([sets[i] for i in full])):
                    signs[i] = sign.tobytes()
                    keys[i] = sets[i].sum().tobytes() + mix64(sets[i]).sum().tobytes()
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), block.column("row"), pa.array(map(len, sets), pa.int64()),
                 pa.array(keys, pa.binary()), pa.array(signs, pa.binary())],
                names=["doc_id", "row", "n_shingles", "key", "signature"])

    return docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), "text").mapInArrow(
        run, f"doc_id {dict(docs.dtypes)['doc_id']}, row long, n_shingles long, key binary, signature binary")


def band_members(classes: DataFrame) -> DataFrame:
    """One row per class and band: node, the band's number, and a hash of its values."""
    part = lambda i: F.substring("signature", 4 * BAND_ROWS * i + 1, 4 * BAND_ROWS)
    return classes.select("node", F.posexplode(F.array(*(
        F.xxhash64(F.lit(i), part(i)) for i in range(BANDS)))).alias("number", "band"))


def likely_pairs(pairs: DataFrame, classes: DataFrame, threshold: float) -> DataFrame:
    """The pairs (a, b) of classes that the signatures do not rule out, with matches."""
    least = least_matches(threshold)

    @returning_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alive, matches = plausible(_unpack(batch.column("sign_a")), _unpack(batch.column("sign_b")), least)
            yield pa.RecordBatch.from_arrays(
                [*batch.select(["a", "b"]).take(pa.array(alive)).columns, pa.array(matches)],
                names=["a", "b", "matches"])

    sign = lambda side: classes.select(F.col("node").alias(side), F.col("signature").alias(f"sign_{side}"))
    return pairs.join(sign("a"), "a").join(sign("b"), "b").select("a", "b", "sign_a", "sign_b").mapInArrow(
        run, "a long, b long, matches long")


def _pairs_of_group(group: dict[str, np.ndarray], signs: np.ndarray,
                    least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Likely pairs of different components in a group, the likeliest first.

    A pair counts only in the first band it shares, and between two blocks only
    if it has one class in each.
    """
    labels, own = group["label"], group["own"]
    one_block = (own == own[0]).all()
    found = [np.zeros((3, 0), np.int64)]
    for i in range(len(labels) - 1):
        others = i + 1 + np.flatnonzero((labels[i + 1:] != labels[i]) & (one_block | (own[i + 1:] != own[i])))
        if not len(others):
            continue
        alive, matches = plausible(np.broadcast_to(signs[i], (len(others), HASHES)), signs[others], least)
        others = others[alive]
        first = (signs[others] == signs[i]).reshape(-1, BANDS, BAND_ROWS).all(2).argmax(1) == group["number"][0]
        found.append(np.stack([np.full(first.sum(), i), others[first], matches[first]]))
    i, j, matches = np.concatenate(found, 1)
    order = np.argsort(-matches, kind="stable")
    return i[order], j[order]


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The groups of record batches that are sorted by ``group``."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch] if held is None else [*held.to_batches(), batch])
        edges = np.flatnonzero(np.diff(table.column("group").to_numpy())) + 1
        for start, stop in zip([0, *edges], edges):
            yield table.slice(start, stop - start)
        held = table.slice(edges[-1] if len(edges) else 0)
    if held is not None:
        yield held


GROUPED = "group long, number int, own int, node long, label long"


def _arrays(group: pa.Table) -> dict[str, np.ndarray]:
    return {c: group.column(c).to_numpy() for c in ("number", "own", "node", "label")}


def links_across(shared: DataFrame, classes: DataFrame, labels: DataFrame, docs: DataFrame,
                 words: int, percent: int) -> DataFrame:
    """Confirmed links (a, b) between components that share a band.

    ``shared`` has the members (band, number, node) of bands with several classes,
    and the ``size`` of each band.

    Large bands are cut into blocks, and every two blocks meet in one group. A
    first pass over the signatures finds the classes with a likely partner;
    only their texts are sent to the groups, once each.
    """
    least = least_matches(percent / 100)
    known = shared.join(measured(labels), "node", "left").withColumn("label", F.coalesce("component", "node"))
    mixed = known.groupBy("band").agg(F.min("label").alias("low"), F.max("label").alias("high")).where(
        "low != high")
    blocks = F.ceil(F.col("size") / BLOCK_ROWS).cast("int")
    own = F.pmod(F.xxhash64("node"), blocks).cast("int")
    rows = known.join(mixed, "band").select(
        "band", "number", "node", "label", own.alias("own"),
        F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other")).select(
        F.xxhash64("band", F.least("own", "other"), F.greatest("own", "other")).alias("group"),
        "number", "own", "node", "label")

    @returning_memory
    def with_partner(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches):
            i, j = _pairs_of_group(_arrays(group), _unpack(group.column("signature")), least)
            if len(i):
                yield from group.drop_columns("signature").take(np.union1d(i, j)).combine_chunks().to_batches()

    @returning_memory
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches):
            rows = _arrays(group)
            sets = shingle_sets(group.column("text").cast(pa.binary()).to_pylist(), words)
            root, links = {}, []

            def find(label: int) -> int:
                while label in root:
                    label = root[label]
                return label

            for i, j in zip(*_pairs_of_group(rows, _unpack(group.column("signature")), least)):
                a, b = find(rows["label"][i]), find(rows["label"][j])
                if a != b and overlap(sets[i], sets[j], percent):
                    root[a] = b
                    links.append((rows["node"][i], rows["node"][j]))
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*links)], names=["a", "b"])

    def by_group(rows: DataFrame) -> DataFrame:
        return rows.repartition("group").sortWithinPartitions("group", "node")

    signed = rows.join(classes.select("node", "signature"), "node")
    wanted = materialize(by_group(signed.select("group", "number", "own", "node", "label", "signature"))
                         .mapInArrow(with_partner, GROUPED))
    texts = measured(wanted.select("node").distinct().join(classes, "node").select("node", "row", "signature"))
    texts = _texts(docs).join(texts, F.col("of") == F.col("row")).dropDuplicates(["node"])
    return by_group(wanted.join(texts, "node").select(
        "group", "number", "own", "node", "label", "signature", "text")).mapInArrow(confirm, "a long, b long")


def overlap(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sets of shingles share ``percent`` or more of their union."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    both = np.concatenate([a, b])
    both.sort()
    shared = int((both[1:] == both[:-1]).sum())
    return 100 * shared >= percent * (len(both) - shared)


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.xxhash64("doc_id", "text").alias("of"), "text")


def confirmed(pairs: DataFrame, classes: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets of shingles overlap by ``percent`` or more."""
    @returning_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(iter([batch]), "text_a", 1 << 20):
                first, second = (shingle_sets(block.column(c).cast(pa.binary()).to_pylist(), words)
                                 for c in ("text_a", "text_b"))
                near = [overlap(x, y, percent) for x, y in zip(first, second)]
                yield block.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    def side(name: str) -> DataFrame:
        rows = measured(pairs.select("a", "b").join(
            classes.select(F.col("node").alias(name), "row"), name).select("a", "b", "row"))
        return _texts(docs).join(rows, F.col("of") == F.col("row")).select(
            "a", "b", F.col("text").alias(f"text_{name}"))

    return side("a").join(side("b"), ["a", "b"]).select("a", "b", "text_a", "text_b").mapInArrow(
        run, "a long, b long").distinct()


def near_copies(docs: DataFrame, words: int = 4, percent: int = 80) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id.

    Words are runs without ASCII white space, with A-Z as a-z. ``component_id``
    is the smallest doc_id that links lead to. Null and empty texts have no
    shingles and stand alone; rows that repeat a text share a component. Other
    columns are ignored.
    """
    rows = _labelled(docs, words, percent)
    names = rows.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    linked = rows.where("component is not null").join(names, "component")
    return linked.select("doc_id", "n_shingles", "component_id").union(
        rows.where("component is null").select("doc_id", "n_shingles", "doc_id"))


def _labelled(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Every document: doc_id, row, n_shingles, component (null without shingles)."""
    threshold = percent / 100
    hashed = materialize(hash_documents(docs, words))
    classes = materialize(hashed.where("key is not null").groupBy("key").agg(
        F.min("row").alias("row"), F.first("signature").alias("signature")).withColumn(
        "node", F.monotonically_increasing_id()))
    members = band_members(classes)
    leaders = members.groupBy("band").agg(F.min("node").alias("a"), F.count("*").alias("size")).where("size > 1")
    shared = materialize(members.join(leaders, "band"))
    pairs = shared.where("node != a").select("a", F.col("node").alias("b")).distinct()
    likely = likely_pairs(pairs, classes, threshold).groupBy("b").agg(F.max_by("a", "matches").alias("a"))
    links = materialize(confirmed(materialize(likely), classes, docs, words, percent))
    more = materialize(links_across(shared, classes, components(links), docs, words, percent))
    labels = components(links.union(more))
    nodes = classes.select("key", "node").join(labels, "node", "left").select(
        "key", F.coalesce("component", "node").alias("component"))
    return hashed.select("doc_id", "row", "n_shingles", "key").join(nodes, "key", "left")


def drop_near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of near copies, all columns kept.

    The row with the smallest doc_id stays. Rows without words all stay, and so do
    rows that repeat both doc_id and text (remove exact copies first).
    """
    rows = _labelled(docs, words, percent)
    first = rows.where("component is not null").groupBy("component").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("first"))
    dropped = measured(rows.join(first, "component").where("row != first.row").select(
        F.col("row").alias("dropped")).distinct())
    marked = docs.select(F.struct("*").alias("doc"), F.xxhash64("doc_id", "text").alias("row"))
    return marked.join(dropped, F.col("row") == F.col("dropped"), "left_anti").select("doc.*")


def near_copy_table(spark: SparkSession, base: str) -> DataFrame:
    """Every document with its component of near copies; one of each component is kept."""
    return near_copies(read_table(spark, base, "documents")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
