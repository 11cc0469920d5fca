"""Mining of phrases: neighbouring words that occur together more often than apart.

Occurrences form relations. The relation of length k has a row for every text: an
array that holds, at the place of each word, the key of the frequent phrase of k
words that starts there, or 0. Arrays keep the order of the text, so joining a
relation with itself at adjacent places is a merge without a shuffle. A step

1. merges neighbours of length k, which overlap in k - 1 words, to length k + 1,
2. counts the groups, and keeps those that are frequent,
3. drops all other occurrences, and writes the relation for the next step.

The third part looks groups up in a Bloom filter of at most ``FILTER_BITS``. What it
lets through by mistake is dropped when the next length is counted. A phrase is
known by a key of 64 bits, which also holds its language.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from levelcast.llm.common import discard, mix64, returning_memory, span_hashes, text_blocks, word_places
from levelcast.session import materialize, new_output_dir
from levelcast.sources.tables import read_table

LONGEST = 4                # words of the longest phrase
LEAST = 30                 # occurrences that make a phrase frequent
COVERED = 80               # percent of its occurrences within one longer phrase that make a phrase redundant
FILTER_BITS = 1 << 27
NO_LANGUAGE = "und"

_BREAKS = np.zeros(256, bool)
_BREAKS[list(b".,;:!?\n\x0b\x0c\r")] = True
# Every byte between words becomes a space.
_CLEAN = np.where(_BREAKS, 32, np.arange(256)).astype(np.uint8)
_ORDER = np.uint64(0x9E3779B97F4A7C15)


def _keys_of_words(texts: list[bytes], langs: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list]:
    """Word keys of texts laid out by place, the places where each text ends, the
    places of the words, and a view of the words' bytes with their starts and ends.

    A place without a word parts two pieces, and the last place of a text is empty.
    """
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    clean = _CLEAN[data]
    starts, ends = word_places(clean)
    hashes, = span_hashes(clean, starts, ends, lower=True)
    breaks = np.cumsum(_BREAKS[data])
    stops = np.cumsum([len(t) + 1 for t in texts])
    text = np.searchsorted(stops, starts, "right")
    by_lang = {lang: int.from_bytes(blake2b(lang.encode(), digest_size=8).digest()) for lang in set(langs)}
    places = np.arange(len(starts)) + breaks[starts]
    ends_at = np.searchsorted(starts, stops) + breaks[stops - 1]
    keys = np.zeros(ends_at[-1], np.uint64)
    keys[places] = mix64(hashes + np.array([by_lang[lang] for lang in langs], np.uint64)[text]) | np.uint64(1)
    return keys, ends_at, places, [clean, starts, ends]


def _joined(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    return mix64(first * _ORDER + last) | np.uint64(1)


def _longer(keys: np.ndarray) -> np.ndarray:
    """Keys of the phrases that each two neighbours form, 0 where one is missing."""
    out = np.zeros_like(keys)
    both = np.flatnonzero((keys[:-1] != 0) & (keys[1:] != 0))
    out[both] = _joined(keys[both], keys[both + 1])
    return out


class KeyFilter:
    """A Bloom filter over the column ``key`` of a table, with two bits a key."""

    def __init__(self, keys: DataFrame):
        self.size = min(FILTER_BITS, max(1 << 10, 1 << (16 * keys.count()).bit_length()))
        places = F.explode(F.array(*(F.shiftrightunsigned("key", n).bitwiseAND(F.lit(self.size - 1))
                                     for n in (1, 33)))).alias("place")
        words = keys.select(places).groupBy(F.shiftright("place", 6).alias("word")).agg(
            F.bit_or(F.expr("shiftleft(1L, cast(place & 63 as int))")).alias("bits")).toArrow()
        self.bits = np.zeros(self.size // 64, np.uint64)
        self.bits[words.column("word").to_numpy()] = words.column("bits").to_numpy().view(np.uint64)

    def has(self, keys: np.ndarray) -> np.ndarray:
        found = keys != 0
        for n in (1, 33):
            place = keys >> np.uint64(n) & np.uint64(self.size - 1)
            found &= (self.bits[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)
        return found


def _texts_and_langs(block: pa.RecordBatch) -> tuple[list[bytes], list[str]]:
    return block.column("text").cast(pa.binary()).fill_null(b"").to_pylist(), block.column("lang").to_pylist()


def _longs(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _numbers(value: int, n: int) -> pa.Array:
    return pa.array(np.full(n, value, np.int32))


def count_words(docs: DataFrame) -> DataFrame:
    """Occurrences of each word (key, n), and of all words of a language (lang, n)."""
    @returning_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, limit=1 << 20):
            texts, langs = _texts_and_langs(block)
            keys, ends, _, _ = _keys_of_words(texts, langs)
            sizes = np.diff(np.concatenate([[0], np.cumsum(keys != 0)])[ends], prepend=0)
            found, n = np.unique(keys[keys != 0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array([None] * len(found), pa.string()), _longs(found), pa.array(n)],
                                             names=["lang", "key", "n"])
            yield pa.RecordBatch.from_arrays(
                [pa.array(langs, pa.string()), pa.array([None] * len(langs), pa.int64()), pa.array(sizes)],
                names=["lang", "key", "n"])

    return docs.mapInArrow(run, "lang string, key long, n long").groupBy("lang", "key").agg(F.sum("n").alias("n"))


def word_relation(docs: DataFrame, frequent: KeyFilter) -> DataFrame:
    """The relation of length 1, ``keys`` per text, with the words that a task meets first."""
    @returning_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, np.uint64)
        for block in text_blocks(batches, limit=1 << 20):
            texts, langs = _texts_and_langs(block)
            keys, ends, places, (clean, starts, stops) = _keys_of_words(texts, langs)
            keys[~frequent.has(keys)] = 0
            found, first = np.unique(keys[places], return_index=True)
            new = (found != 0) & ~np.isin(found, seen, assume_unique=True)
            seen = np.union1d(seen, found[new])
            data = clean.tobytes()
            words = [data[a:b].lower() for a, b in zip(starts[first[new]], stops[first[new]])]
            lists = lambda values, n: pa.ListArray.from_arrays(pa.array(n, pa.int32()), values)
            named = [0, *[int(new.sum())] * len(texts)]
            yield pa.RecordBatch.from_arrays(
                [lists(_longs(keys), [0, *ends]), lists(_longs(found[new]), named),
                 lists(pa.array(words, pa.binary()).cast(pa.string()), named),
                 lists(pa.array([langs[i] for i in np.searchsorted(ends, places[first[new]], "right")], pa.string()),
                       named), _numbers(TaskContext.get().partitionId(), len(texts))],
                names=["keys", "new", "words", "langs", "part"])

    return docs.mapInArrow(
        run, "keys array<long>, new array<long>, words array<string>, langs array<string>, part int")


def _blocks(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """The keys of about ``limit`` places at a time, in whole texts of one part of the
    relation, with the places where the texts end and the number of the part."""
    for batch in batches:
        ends = np.cumsum(batch.column("keys").value_lengths().to_numpy())
        parts = batch.column("part").to_numpy()
        edges = np.append(np.flatnonzero(np.diff(parts)) + 1, len(parts))
        start = 0
        while start < len(ends):
            base = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, base + limit, "right")))
            stop = min(stop, int(edges[np.searchsorted(edges, start, "right")]))
            keys = batch.column("keys").slice(start, stop - start).flatten().to_numpy().view(np.uint64)
            yield keys, ends[start:stop] - base, int(parts[start])
            start = stop


def _in_part(keys: np.ndarray, part: int) -> np.ndarray:
    """Keys that stand for phrases together with a part of the relation; see ``IN_PART``."""
    return keys ^ np.uint64(part << 1) ^ np.uint64(part << 33)


IN_PART = "key ^ shiftleft(cast(part as long), 1) ^ shiftleft(cast(part as long), 33)"


def count_longer(relation: DataFrame, least: int) -> DataFrame:
    """The phrases one word longer than those of ``relation`` that occur ``least`` times.

    Returns key, n, and one ``part`` of the relation that has the phrase.
    """
    @returning_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, _, part in _blocks(batches, 2_000_000):
            longer = _longer(keys)
            found, n = np.unique(longer[longer != 0], return_counts=True)
            yield pa.RecordBatch.from_arrays([_longs(found), pa.array(n), _numbers(part, len(found))],
                                             names=["key", "n", "part"])

    # Counts are summed per block above, so no phrase is hot, and rows go straight to the shuffle.
    return relation.select("keys", "part").mapInArrow(run, "key long, n long, part int").repartition("key").groupBy(
        "key").agg(F.sum("n").alias("n"), F.max("part").alias("part")).where(f"n >= {least}")


def longer_relation(relation: DataFrame, frequent: KeyFilter, named: KeyFilter) -> DataFrame:
    """The relation one word longer, without the phrases that are not frequent.

    With the phrases that a task meets first come the keys of their two halves:
    ``first`` lacks the last word, ``last`` the first. Each phrase is named so by the
    part that ``named`` holds for it, and rarely by another.
    """
    @returning_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, np.uint64)
        for keys, ends, part in _blocks(batches, 1_000_000):
            longer = _longer(keys)
            longer[~frequent.has(longer)] = 0
            found, at = np.unique(longer, return_index=True)
            new = (found != 0) & named.has(_in_part(found, part)) & ~np.isin(found, seen, assume_unique=True)
            seen, at = np.union1d(seen, found[new]), at[new]
            halves = pa.array([0, *[len(at)] * len(ends)], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array([0, *ends], pa.int32()), _longs(longer)),
                 *(pa.ListArray.from_arrays(halves, _longs(x)) for x in (found[new], keys[at], keys[at + 1])),
                 _numbers(part, len(ends))],
                names=["keys", "new", "first", "last", "part"])

    return relation.select("keys", "part").mapInArrow(
        run, "keys array<long>, new array<long>, first array<long>, last array<long>, part int")


def frequent_phrases(docs: DataFrame, longest: int = LONGEST, least: int = LEAST) -> tuple[DataFrame, DataFrame]:
    """All phrases of 1 to ``longest`` words that occur ``least`` times, and the words per language.

    Of a phrase: its key, language, words, count n, the keys of its two parts that
    are a word shorter, and the counts of its beginnings and endings, shortest first.
    """
    spark = docs.sparkSession
    docs = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text")
    folder = new_output_dir(spark, "phrases")

    def stored(relation: DataFrame, size: int) -> DataFrame:
        # Keys repeat, so a larger dictionary than usual pays.
        relation.write.option("parquet.dictionary.page.size", 16 << 20).parquet(f"{folder}/{size}")
        return spark.read.parquet(f"{folder}/{size}")

    counts = materialize(count_words(docs).where(f"lang is not null or n >= {least}"))
    found = counts.where("key is not null").select("key", "n")
    relation = stored(word_relation(docs, KeyFilter(found)), 1)
    words = relation.select(F.explode(F.arrays_zip("new", "words", "langs")).alias("w")).select(
        F.col("w.new").alias("key"), F.col("w.langs").alias("lang"), F.array("w.words").alias("words"))
    none = F.array().cast("array<long>")
    found = materialize(found.join(words.dropDuplicates(["key"]), "key").select(
        "key", "lang", "words", "n", F.lit(None).cast("long").alias("first"), F.lit(None).cast("long").alias("last"),
        none.alias("heads"), none.alias("tails")))
    phrases = found
    for size in range(2, longest + 1):
        grown = materialize(count_longer(relation, least))
        relation = longer_relation(relation, KeyFilter(grown), KeyFilter(grown.select(F.expr(IN_PART).alias("key"))))
        if size < longest:
            relation = stored(relation, size)
            discard(spark, f"{folder}/{size - 1}")
        parts = relation.select(F.explode(F.arrays_zip("new", "first", "last")).alias("p")).select(
            F.col("p.new").alias("key"), "p.first", "p.last").dropDuplicates(["key"])
        head = found.select(F.col("key").alias("first"), "lang", F.col("words").alias("start"),
                            F.concat("heads", F.array("n")).alias("heads"))
        tail = found.select(F.col("key").alias("last"), F.slice("words", -1, 1).alias("end"),
                            F.concat("tails", F.array("n")).alias("tails"))
        found = materialize(grown.join(parts, "key").join(head, "first").join(tail, "last").select(
            "key", "lang", F.concat("start", "end").alias("words"), "n", "first", "last", "heads", "tails"))
        phrases = phrases.union(found)
    discard(spark, folder)
    return phrases, counts.where("lang is not null").select("lang", "n")


def collocations(docs: DataFrame, longest: int = LONGEST, least: int = LEAST, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by how firmly their words belong together.

    Returns lang, rank, phrase, a (its occurrences), l and r (those of the two parts
    at its weakest cut), n (all words of the language) and score, which is
    2,000,000 * a / (l + r), rounded down. A phrase that mostly occurs within one
    longer frequent phrase is left out. Words are parted by spaces and tabs, and
    phrases do not cross punctuation or line ends; A-Z count as a-z.

    ``docs`` needs text and lang; other columns are ignored. Null texts are empty,
    a null lang is ``und``, repeated rows count each time, and a table without
    words gives no rows.
    """
    phrases, totals = frequent_phrases(docs, longest, least)
    within = phrases.where("first is not null").select(F.explode(F.array("first", "last")).alias("key"), "n").groupBy(
        "key").agg(F.max("n").alias("longer"))
    cuts = F.expr("""array_min(transform(sequence(1, size(words) - 1), i -> struct(
        (cast(n as decimal(20, 0)) * 2000000bd) div cast(heads[i - 1] + tails[size(words) - i - 1] as decimal(20, 0))
            as score, i as cut, heads[i - 1] as l, tails[size(words) - i - 1] as r)))""")
    scored = phrases.where("size(words) > 1").join(within, "key", "left").where(
        f"longer is null or 100 * longer < {COVERED} * n").select(
        "lang", F.array_join("words", " ").alias("phrase"), F.col("n").alias("a"), cuts.alias("cut"))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", "n",
                                              "cut.score")


def phrase_table(spark: SparkSession, base: str) -> DataFrame:
    """The strongest phrases of each language of the documents."""
    return collocations(read_table(spark, base, "documents"))
