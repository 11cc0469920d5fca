"""Removal of passages that several documents share, wherever they start and end.

A passage is a run of ``least_words`` words or more, equal with the white space
between its words. It is found by its *runs* of exactly ``least_words`` words,
one from every word on. Each run has a *mark*, the smallest hash among the
shorter word groups in it: equal runs have equal marks, and neighbours mostly
share theirs, so a text has few. Only runs whose mark occurs in several
documents are compared, each by two hashes of 64 bits. Every word in a run that
an earlier document has is removed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from levelcast.llm.common import measured, mix64, span_hashes, text_blocks, word_places
from levelcast.session import materialize
from levelcast.sources.tables import read_table

# Bytes of text hashed at once; the hashes take some fifty times as much memory.
_BLOCK_BYTES = 1 << 20
_BASES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)


def _over(values: np.ndarray, size: int, join: Callable) -> np.ndarray:
    """``join`` over every ``size`` neighbours; it may take a value in twice."""
    reach = 1
    while reach < size:
        step = min(reach, size - reach)
        values = join(values[:max(0, len(values) - step)], values[step:])
        reach += step
    return values


class WordRuns:
    """The runs of ``size`` words in each of ``texts``: text, first word and mark."""

    def __init__(self, texts: list[bytes], size: int):
        data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
        starts, ends = word_places(data)
        self.size = size
        # Hashes of the words alone and with the white space up to the next word.
        self.words, self.spaced = span_hashes(data, starts, ends, np.append(starts[1:], len(data))[:len(starts)])
        counts = np.diff(np.searchsorted(starts, np.cumsum([len(t) + 1 for t in texts])), prepend=0)
        text = np.repeat(np.arange(len(texts)), counts)
        self.at = np.flatnonzero(text[:max(0, len(text) - size + 1)] == text[size - 1:])
        self.text = text[self.at]
        self.first = self.at - (np.cumsum(counts) - counts)[self.text]
        group = (size + 1) // 2
        groups = _over(self.words, group, lambda a, b: mix64(a * _BASES[0] + b))
        self.marks = _over(groups, size - group + 1, np.minimum)[self.at].view(np.int64)

    def keys(self, chosen: np.ndarray) -> list[np.ndarray]:
        """Two hashes of each chosen run, white space between its words included."""
        at, last = self.at[chosen], self.words[self.at[chosen] + self.size - 1]
        if self.size == 1:
            return [mix64(last * base).view(np.int64) for base in _BASES]
        return [mix64(_over(self.spaced, self.size - 1, lambda a, b: mix64(a * base + b))[at] * base + last)
                .view(np.int64) for base in _BASES]


def without_words(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """``text`` without the words of ``spans`` (first word, word after the last).

    Of the white space around a removed span the side with more line breaks
    stays, and a break inside the span still parts the lines around it.
    """
    starts, ends = word_places(np.frombuffer(text + b" ", np.uint8))
    kept, done = [], 0
    for first, stop in spans:
        before = text[ends[first - 1]:starts[first]] if first else b""
        after = text[ends[stop - 1]:starts[stop]] if stop < len(starts) else b""
        inside = b"\n" if b"\n" in text[starts[first]:ends[stop - 1]] else b""
        kept.append(text[done:ends[first - 1] if first else 0])
        if first and stop < len(starts):
            kept.append(max(before, after, inside, key=lambda gap: gap.count(b"\n")))
        done = starts[stop] if stop < len(starts) else len(text)
    return b"".join([*kept, text[done:]])


def _identified(docs: DataFrame) -> DataFrame:
    """Add ``row`` (a hash of id and text) and ``doc``, by which documents are ordered."""
    row = F.xxhash64("doc_id", "text")
    return docs.select("doc_id", "text", row.alias("row"), F.coalesce(F.col("doc_id"), row).alias("doc"))


def _texts(block: pa.RecordBatch) -> list[bytes]:
    return block.column("text").fill_null("").cast(pa.binary()).to_pylist()


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)).astype(np.int32)), pa.array(values))


def _shared_marks(docs: DataFrame, size: int) -> DataFrame:
    """For each row the marks that other documents have too."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, limit=_BLOCK_BYTES):
            runs = WordRuns(_texts(block), size)
            order = np.lexsort([runs.marks, runs.text])
            text, marks = runs.text[order], runs.marks[order]
            new = np.ones(len(order), bool)
            new[1:] = (text[1:] != text[:-1]) | (marks[1:] != marks[:-1])
            yield pa.RecordBatch.from_arrays(
                [*block.select(["row", "doc"]).columns,
                 _lists(marks[new], np.bincount(text[new], minlength=block.num_rows))], names=["row", "doc", "marks"])

    marks = materialize(docs.select("row", "doc", "text").mapInArrow(run, "row long, doc long, marks array<long>"))
    marks = marks.select("row", "doc", F.explode("marks").alias("mark"))
    several = measured(marks.groupBy("mark").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where(
        "first != last").select("mark"))
    return measured(marks.join(several, "mark").groupBy(F.col("row").alias("of")).agg(
        F.collect_set("mark").alias("marks")))


def _repeated_spans(docs: DataFrame, size: int) -> DataFrame:
    """For each row the spans of words that stand in runs of an earlier document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, limit=_BLOCK_BYTES):
            runs = WordRuns(_texts(block), size)
            marks = block.column("marks")
            shared = np.zeros(len(runs.marks), bool)
            edges = np.searchsorted(runs.text, np.arange(block.num_rows + 1))
            for i, (start, stop) in enumerate(zip(edges[:-1], edges[1:])):
                shared[start:stop] = np.isin(runs.marks[start:stop], marks[i].values.to_numpy())
            # A line repeated many times gives few different runs: each goes out once per text.
            parts = np.column_stack([*runs.keys(shared), runs.text[shared]])
            order = np.lexsort(parts.T)
            parts, words = parts[order], runs.first[shared][order].astype(np.int32)
            new = np.flatnonzero(np.append(True, (parts[1:] != parts[:-1]).any(axis=1))[:len(parts)])
            places = np.append(new, len(parts)).astype(np.int32) * words.itemsize
            yield pa.RecordBatch.from_arrays(
                [pa.array(parts[new, 0]), pa.array(parts[new, 1]),
                 *block.select(["row", "doc"]).take(pa.array(parts[new, 2])).columns,
                 pa.Array.from_buffers(pa.binary(), len(new), [None, pa.py_buffer(places), pa.py_buffer(words)])],
                names=["key", "check", "row", "doc", "words"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = []
            for words in batch.column("words"):
                words = np.unique(np.frombuffer(b"".join(words.as_py()), np.int32))
                parted = np.flatnonzero(np.diff(words) > size)
                spans.append([{"start": a, "end": b + size} for a, b in zip(
                    words[np.append(0, parted + 1)].tolist(), words[np.append(parted, -1)].tolist())])
            yield pa.RecordBatch.from_arrays([batch.column("of"), pa.array(spans, pa.list_(pa.struct(
                [("start", pa.int32()), ("end", pa.int32())])))], names=["of", "spans"])

    runs = docs.join(_shared_marks(docs, size), F.col("row") == F.col("of")).select(
        "row", "doc", "text", "marks").mapInArrow(run, "key long, check long, row long, doc long, words binary")
    later = runs.withColumn("first", F.min("doc").over(Window.partitionBy("key", "check"))).where("doc != first")
    return measured(later.groupBy(F.col("row").alias("of")).agg(F.collect_list("words").alias("words")).mapInArrow(
        join, "of long, spans array<struct<start int, end int>>"))


def remove_repeated_passages(docs: DataFrame, least_words: int = 50) -> DataFrame:
    """``docs`` (doc_id, text) without passages that an earlier document has.

    A passage is a run of ``least_words`` words or more that two documents
    share, also from within a line or to within one; the document with the
    smallest doc_id keeps it. Returns doc_id, text, how many lines lost all
    their words, and how many characters were removed. Null texts stay null.
    Repeats within one document stay, and rows that repeat a doc_id count as
    one document. Other columns are ignored.
    """
    docs = _identified(docs)

    def without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            texts, lines_out, chars_out = [], [], []
            for text, spans in zip(block.column("text").to_pylist(), block.column("spans").to_pylist()):
                kept, lines = text, 0
                if spans:
                    kept = without_words(text.encode(), [(s["start"], s["end"]) for s in spans]).decode()
                    lines = sum(bool(x.strip()) for x in text.split("\n")) - sum(
                        bool(x.strip()) for x in kept.split("\n"))
                texts.append(kept)
                lines_out.append(lines)
                chars_out.append(len(text or "") - len(kept or ""))
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(texts, pa.string()), pa.array(lines_out, pa.int64()),
                 pa.array(chars_out, pa.int64())], names=["doc_id", "text", "removed_lines", "removed_chars"])

    return docs.join(_repeated_spans(docs, least_words), F.col("row") == F.col("of"), "left").select(
        "doc_id", "text", "spans").mapInArrow(
        without, f"doc_id {dict(docs.dtypes)['doc_id']}, text string, removed_lines long, removed_chars long")


def passage_table(spark: SparkSession, base: str) -> DataFrame:
    """Every document without the passages of 50 words or more that an earlier one has."""
    return remove_repeated_passages(read_table(spark, base, "documents"))
