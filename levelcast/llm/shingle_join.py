"""Join of documents whose sets of word shingles have a Jaccard distance of 20 % or less.

The distance is a metric, and the join uses its triangle inequality. But two
documents without a common shingle lie at distance 1, where no pivot tells them
apart. So the join starts from neighbourhoods:

1. Documents with equal sets form one class.
2. The shingles of a class fall into parts by their hash. A close set differs in
   fewer shingles than there are parts, so at least one of the first parts is the
   same. Classes with an equal part form a neighbourhood. A neighbourhood that
   is too large is cut again by a second and third equal part, which close sets
   must share as well.
3. The first class of a neighbourhood is its pivot. Classes close to their pivot
   are linked to it, which settles groups of copies of any size.
4. Neighbourhoods that still hold several components are cut into the Voronoi
   regions of some of their members. Classes near a border go to both sides, and
   regions are cut further, down to a size where all are compared.

Step 4 measures distances between rows of bits, one bit for whether a bin holds an
odd number of shingles. They never exceed the distances of the sets, so no link is
lost. Every link is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levelcast.llm.common import measured, mix64, text_blocks
from levelcast.llm.components import components
from levelcast.llm.near_copies import confirmed, overlap, shingle_sets
from levelcast.session import materialize
from levelcast.sources.tables import read_table

BITS, LONG_BITS = 2048, 16384       # bins for a set's shingles, and for those of a long text
LONG = 2000                         # shingles of a long text
MORE = 3                  # parts beyond the first ones, to cut large neighbourhoods with
LARGE = 2048              # classes of a neighbourhood that are joined at once
SMALL = 64                # classes of a region that are compared without pivots
PIVOTS = 8

# Sizes of sets are grouped, each group reaching half as far again as the one before.
_SIZES = np.unique((1.5 ** np.arange(1, 90)).astype(np.int64) + 1)
_PART = np.uint64(0xC2B2AE3D27D4EB4F)


def equal_parts(sets: list[np.ndarray], percent: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Keys of the parts of each set: of the first ones, and of up to ``MORE`` further ones a size group.

    Two sets of similarity ``percent`` have an equal key among the first parts of both, and
    n + 1 of them among these and n further ones. The parts of a pair follow from the size
    group of its smaller set, so a set also has keys for the groups below that its partners
    may belong to. Full parts come before empty ones.
    """
    sizes = np.array([len(s) for s in sets])
    values, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    hashes = mix64(values + _PART)
    own = np.searchsorted(_SIZES, sizes, "right")
    lowest = np.searchsorted(_SIZES, -(-sizes * percent // 100), "right")
    first, more = [[] for _ in sets], [[] for _ in sets]
    for down in range(int((own - lowest).max()) + 1):
        group = own - down
        differ = sizes * (100 - percent) // percent
        if down:
            differ = (sizes + np.minimum(sizes, _SIZES[group] - 1)) * (100 - percent) // (100 + percent)
        parts = (_SIZES[group] * (100 - percent) * 27 // (25 * percent) + 5).astype(np.uint64)
        part = (values >> np.uint64(32)) * parts[owner] >> np.uint64(32)
        starts = np.flatnonzero(np.r_[True, (part[1:] != part[:-1]) | (owner[1:] != owner[:-1])])
        salt = lambda number, group: number * _PART + group.astype(np.uint64)
        keys = mix64(np.add.reduceat(hashes, starts) + mix64(salt(part[starts], group[owner[starts]])))
        edges = np.searchsorted(owner[starts], np.arange(len(sets) + 1))
        for i in np.flatnonzero(group >= lowest):
            found, needed = keys[edges[i]:edges[i + 1]], differ[i] + 1
            if len(found) < needed + MORE:
                empty = np.setdiff1d(np.arange(parts[i], dtype=np.uint64), part[starts[edges[i]:edges[i + 1]]])
                found = np.concatenate([found, mix64(mix64(salt(empty, group[i:i + 1])))])
            first[i].append(found[:needed])
            more[i].append(found[needed:needed + MORE])
    return [np.concatenate(x) for x in first], [np.concatenate(x) for x in more]


def odd_bins(sets: list[np.ndarray]) -> list[bytes]:
    """For each set, one bit for every bin: whether it holds an odd number of the set's values."""
    out = []
    for values in sets:
        size = LONG_BITS if len(values) > LONG else BITS
        counts = np.bincount((values & np.uint64(size - 1)).astype(np.int64), minlength=size)
        out.append(np.packbits((counts & 1).astype(np.uint8)).tobytes())
    return out


def bit_rows(packed: list[bytes]) -> np.ndarray:
    """Bits of equal length for all sets; longer rows are folded to the shortest."""
    size = min(map(len, packed), default=8)
    return np.stack([np.bitwise_xor.reduce(np.frombuffer(p, np.uint64).reshape(-1, size // 8), 0) for p in packed])


def distances(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Lower bounds, which are a metric, of the Jaccard distances between sets ``a`` and ``b``."""
    apart = np.maximum(np.bitwise_count(a ^ b).sum(1, dtype=np.int64), np.abs(size_a - size_b))
    return 2 * apart / (size_a + size_b + apart)


def region_pairs(bits: np.ndarray, sizes: np.ndarray, labels: np.ndarray, reach: float) -> np.ndarray:
    """Pairs of rows with different labels whose bounds are within ``reach``, each once."""
    out, regions = [np.zeros((0, 2), np.int64)], [np.arange(len(sizes))]
    while regions:
        rows = regions.pop()
        if (labels[rows] == labels[rows[0]]).all():
            continue
        if len(rows) > SMALL:
            pivots = np.linspace(0, len(rows) - 1, PIVOTS).astype(int)
            away = np.stack([distances(bits[rows], bits[p], sizes[rows], sizes[p]) for p in rows[pivots]])
            # The partner of a class whose nearest pivot is p is at most 2 * reach farther from p than from its own.
            inside = away <= away.min(0) + 2 * reach + 1e-9
            cut = [rows[i] for i in inside]
            if 2 * (inside.sum(1) ** 2).sum() <= len(rows) ** 2:        # at most half the comparisons are left
                regions += cut
                continue
            order = np.argsort(away[0], kind="stable")
            rows, near = rows[order], away[0][order]
        else:
            near = np.zeros(len(rows))
        stops = np.searchsorted(near, near + reach + 1e-9, "right")
        for i, stop in enumerate(stops):
            others = rows[i + 1:stop][labels[rows[i + 1:stop]] != labels[rows[i]]]
            if len(others):
                close = others[distances(bits[others], bits[rows[i]], sizes[others], sizes[rows[i]]) <= reach + 1e-9]
                out.append(np.stack([np.minimum(close, rows[i]), np.maximum(close, rows[i])], 1))
    return np.unique(np.concatenate(out), axis=0)


def describe_sets(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Per document: row (a hash of id and text), size and key of its set, its parts and odd bins."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, limit=1 << 20):
            sets = shingle_sets(block.column("text").cast(pa.binary()).fill_null(b"").to_pylist(), words)
            full = np.array([len(s) > 0 for s in sets])
            kept = [s for s in sets if len(s)]
            first, more = equal_parts(kept, percent) if kept else ([], [])
            at = np.where(full, np.cumsum(full) - 1, 0)
            spread = lambda values, kind: pa.array(values, kind).take(pa.array(at, mask=~full))
            lists = lambda parts: pa.ListArray.from_arrays(
                pa.array(np.cumsum([0, *map(len, parts)]), pa.int32()), pa.array(np.concatenate(
                    [np.zeros(0, np.uint64), *parts]).view(np.int64))).take(pa.array(at, mask=~full))
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), block.column("row"), pa.array(map(len, sets), pa.int64()),
                 spread([s.sum().tobytes() + mix64(s).sum().tobytes() for s in kept], pa.binary()),
                 lists(first), lists(more),
                 spread(odd_bins(kept), pa.binary())],
                names=["doc_id", "row", "n_shingles", "key", "parts", "more", "bits"])

    return docs.select("doc_id", _row(), "text").mapInArrow(
        run, f"doc_id {dict(docs.dtypes)['doc_id']}, row long, n_shingles long, key binary, parts array<long>, "
             "more array<long>, bits binary")


def _row():
    return F.xxhash64("doc_id", "text").alias("row")


def _by_area(rows: DataFrame) -> DataFrame:
    return rows.repartition("area").sortWithinPartitions("area", "node")


def groups_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each ``area``, from batches sorted by it."""
    held = []
    for batch in batches:
        if not batch.num_rows:
            continue
        areas = batch.column("area").to_numpy()
        edges = [0, *np.flatnonzero(np.diff(areas)) + 1, len(areas)]
        if held and held[-1].column("area")[-1].as_py() != areas[0]:
            yield pa.Table.from_batches(held)
            held = []
        for start, stop in zip(edges, edges[1:-1]):
            yield pa.Table.from_batches([*held, batch.slice(start, stop - start)])
            held = []
        held.append(batch.slice(edges[-2]))
    if held:
        yield pa.Table.from_batches(held)


def with_neighbours(members: DataFrame) -> DataFrame:
    """The rows (area, node) of areas with several nodes, with the least node as ``pivot``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, pivot, alone = None, None, False      # of the row before: its area, that area's pivot, whether it is it
        for batch in batches:
            if not batch.num_rows:
                continue
            areas, nodes = batch.column("area").to_numpy(), batch.column("node").to_numpy()
            first = np.r_[areas[0] != last, areas[1:] != areas[:-1]]
            pivots = nodes[np.maximum.accumulate(np.where(first, np.arange(len(areas)), 0))].copy()
            if not first[0]:
                pivots[:(np.flatnonzero(first)[0] if first.any() else len(areas))] = pivot
            second = ~first & np.r_[alone, first[:-1]]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (
                (areas[~first], areas[second]), (pivots[~first], pivots[second]), (nodes[~first], pivots[second]))],
                names=["area", "pivot", "node"])
            last, pivot, alone = areas[-1], pivots[-1], first[-1]

    return _by_area(members).mapInArrow(run, "area long, pivot long, node long")


def mixed_areas(shared: DataFrame, labels: DataFrame) -> DataFrame:
    """Members (area, node, label, size) of the areas that hold several components.

    Areas with the same members count once.
    """
    known = shared.join(labels, "node", "left").withColumn("label", F.coalesce("component", "node"))
    mixed = known.groupBy("area").agg(
        F.min("label").alias("low"), F.max("label").alias("high"), F.count("*").alias("size"),
        F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("who")).where("low != high")
    once = mixed.groupBy("who", "size").agg(F.min("area").alias("area"))
    return known.join(once, "area").select("area", "node", "label", "size")


def links_within(areas: DataFrame, classes: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Confirmed links (a, b) that join the components inside each area.

    Areas above ``LARGE`` are cut into blocks, and every two blocks meet in a task.
    A first pass finds the classes with a possible partner; only their texts are
    fetched.
    """
    reach = 1 - percent / 100
    blocks = F.ceil(F.col("size") / LARGE).cast("int")
    own = F.pmod(F.xxhash64("node"), blocks).cast("int")
    rows = areas.select("area", "node", "label", own.alias("own"),
                        F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other")).select(
        F.xxhash64("area", F.least("own", "other"), F.greatest("own", "other")).alias("area"), "node", "label")

    def pairs(group: pa.Table) -> np.ndarray:
        return region_pairs(bit_rows(group.column("bits").to_pylist()), group.column("n_shingles").to_numpy(),
                            group.column("label").to_numpy(), reach)

    def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups_of(batches):
            chosen = np.unique(pairs(group))
            if len(chosen):
                # Areas that come down to the same classes become one.
                nodes, labels = (group.column(c).to_numpy()[chosen] for c in ("node", "label"))
                same = mix64(nodes.view(np.uint64)).sum(dtype=np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(nodes), same)), pa.array(nodes), pa.array(labels)],
                    names=["area", "node", "label"])

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups_of(batches):
            sets = shingle_sets(group.column("text").cast(pa.binary()).to_pylist(), words)
            labels, nodes = group.column("label").to_pylist(), group.column("node").to_pylist()
            root, links = {}, []

            def find(label: int) -> int:
                while label in root:
                    label = root[label]
                return label

            for i, j in pairs(group):
                a, b = find(labels[i]), find(labels[j])
                if a != b and overlap(sets[i], sets[j], percent):
                    root[a] = b
                    links.append((nodes[i], nodes[j]))
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*links)], names=["a", "b"])

    known = classes.select("node", "n_shingles", "bits")
    wanted = materialize(_by_area(rows.join(known, "node").select(
        "area", "node", "label", "n_shingles", "bits")).mapInArrow(
        possible, "area long, node long, label long").distinct())
    wanted = measured(wanted.join(classes, "node").select("area", "node", "label", "n_shingles", "bits", "row"))
    return _by_area(docs.select(_row(), "text").join(wanted, "row").select(
        "area", "node", "label", "n_shingles", "bits", "text")).mapInArrow(confirm, "a long, b long")


def shingle_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id.

    Words are runs without ASCII white space, with A-Z as a-z. ``component_id`` is
    the smallest doc_id that links lead to. A text of fewer words than a shingle is
    one shingle; null texts and those without words have none and stand alone.
    Rows that repeat a text share a component. Other columns are ignored.
    """
    sets = materialize(describe_sets(docs, words, percent).withColumn("node", F.monotonically_increasing_id()))
    chosen = measured(sets.where("key is not null").groupBy("key").agg(F.min("node").alias("node")))
    classes = sets.join(chosen.select("node"), "node")
    shared = materialize(with_neighbours(classes.select(F.explode("parts").alias("area"), "node")))
    pairs = shared.select(F.col("pivot").alias("a"), F.col("node").alias("b")).where("a != b").distinct()
    near = materialize(close_pairs(pairs, classes, percent))
    links = materialize(confirmed(near, classes.select("node", "row"), docs, words, percent))
    labels = materialize(components(links))
    areas = materialize(mixed_areas(shared, labels).withColumn("used", F.array("area")))
    found = [areas.where(f"size <= {LARGE}")]
    for level in range(MORE):
        large = areas.where(f"size > {LARGE}")
        if large.isEmpty():
            break
        cut = large.join(classes.select("node", F.concat("parts", "more").alias("parts")), "node").select(
            "node", "used", F.explode(F.array_except("parts", "used")).alias("part")).select(
            "node", F.array_sort(F.concat("used", F.array("part"))).alias("used")).withColumn(
            "area", F.xxhash64("used"))
        used = cut.groupBy("area").agg(F.first("used").alias("used"))
        smaller = with_neighbours(cut.select("area", "node").distinct())
        areas = materialize(mixed_areas(smaller, labels).join(used, "area"))
        found.append(areas if level == MORE - 1 else areas.where(f"size <= {LARGE}"))
    more = [links_within(a.select("area", "node", "label", "size"), classes, docs, words, percent) for a in found]
    for part in more:
        links = links.union(part)
    labels = components(materialize(links))
    names = chosen.join(labels, "node", "left").select("key", F.coalesce("component", "node").alias("component"))
    rows = sets.select("doc_id", "n_shingles", "key").join(names, "key", "left")
    least = rows.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return rows.where("component is not null").join(least, "component").select(
        "doc_id", "n_shingles", "component_id").union(
        rows.where("component is null").select("doc_id", "n_shingles", "doc_id"))


def close_pairs(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of classes that their odd bins do not rule out."""
    reach = 1 - percent / 100

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for long in (True, False):
                own = batch.filter(pc.equal(pc.greater(pc.min_element_wise(
                    batch.column("size_a"), batch.column("size_b")), LONG), long))
                if own.num_rows:
                    bits = bit_rows(own.column("bits_a").to_pylist() + own.column("bits_b").to_pylist())
                    away = distances(bits[:own.num_rows], bits[own.num_rows:],
                                     own.column("size_a").to_numpy(), own.column("size_b").to_numpy())
                    yield own.select(["a", "b"]).filter(pa.array(away <= reach + 1e-9))

    side = lambda name: classes.select(F.col("node").alias(name), F.col("n_shingles").alias(f"size_{name}"),
                                       F.col("bits").alias(f"bits_{name}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").select(
        "a", "b", "size_a", "size_b", "bits_a", "bits_b").mapInArrow(run, "a long, b long")


def shingle_group_table(spark: SparkSession, base: str) -> DataFrame:
    """Every document with its component of documents that overlap by 80 % or more."""
    return shingle_groups(read_table(spark, base, "documents"))
