"""Packing token sequences: documents laid into windows of a fixed length.

Each task packs the documents of its own input partition, so nothing is
shuffled. A document longer than the window is cut into full windows; what
remains of each document waits in a pool of bounded size. Windows are filled
from the pool by *minimum bin slack*: a subset-sum over the waiting lengths,
kept as a bit set, finds the lengths that come closest to the window, and
walking back through the bit sets gives how many pieces of each length to
take. Only when no choice fills a window is one piece cut to fit. The last
tokens of a task go into sequences whose lengths are powers of two, which need
no padding.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levelcast.llm.common import returning_memory, text_blocks
from levelcast.llm.tokens import tokenizer_path, word_encoder
from levelcast.sources.tables import read_table

WINDOW = 4096

PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
          "sequence_id long, offset long")


def fullest_choice(counts: np.ndarray, capacity: int) -> dict[int, int]:
    """Lengths (with how many of each) whose sum comes closest to ``capacity``.

    ``counts[n]`` pieces of length n are on offer. The longest piece is always
    taken, so long pieces do not pile up; the sum never exceeds the capacity.
    """
    lengths = np.flatnonzero(counts[:capacity + 1])[::-1].tolist()
    if not lengths:
        return {}
    longest = lengths[0]
    reachable, full, mask = 1 << longest, 1 << capacity, (1 << capacity + 1) - 1
    steps = []
    for length in lengths:
        for _ in range(min(int(counts[length]) - (length == longest), capacity // length)):
            wider = reachable | reachable << length & mask
            if wider == reachable:
                break
            steps.append((length, reachable))
            reachable = wider
            if reachable & full:
                break
        if reachable & full:
            break
    chosen, total = {longest: 1}, reachable.bit_length() - 1
    for length, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + 1
            total -= length
    return chosen


class _Packer:
    """Windows of one task. A piece is (doc_id, start, ids, document's length)."""

    def __init__(self, window: int, first_id: int):
        self.window, self.next_id = window, first_id
        self.waiting, self.counts, self.tokens = defaultdict(list), np.zeros(window + 1, np.int64), 0

    def hold(self, piece: tuple) -> None:
        size = len(piece[2])
        self.waiting[size].append(piece)
        self.counts[size] += 1
        self.tokens += size

    def _take(self, size: int) -> tuple:
        self.counts[size] -= 1
        self.tokens -= size
        return self.waiting[size].pop()

    def sequence(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for doc_id, start, ids, total in pieces:
            yield doc_id, start, len(ids), ids.tobytes(), total, self.next_id, offset
            offset += len(ids)
        self.next_id += 1

    def _cut(self, size: int, room: int) -> tuple:
        """Take the first ``room`` tokens of a waiting piece; the rest keeps waiting."""
        doc_id, start, ids, total = self._take(size)
        if room < size:
            self.hold((doc_id, start + room, ids[room:], total))
        return doc_id, start, ids[:room], total

    def _fill(self, capacity: int) -> Iterator[tuple]:
        pieces = [self._take(size) for size, n in fullest_choice(self.counts, capacity).items()
                  for _ in range(n)]
        room = capacity - sum(len(p[2]) for p in pieces)
        while room:
            larger = np.flatnonzero(self.counts)
            size = int(larger[min(np.searchsorted(larger, room), len(larger) - 1)])
            pieces.append(self._cut(size, min(room, size)))
            room -= len(pieces[-1][2])
        yield from self.sequence(pieces)

    def pack(self, keep: int) -> Iterator[tuple]:
        """Fill windows until fewer than ``keep`` tokens (at least a window) wait."""
        while self.tokens >= max(keep, self.window):
            yield from self._fill(self.window)

    def finish(self) -> Iterator[tuple]:
        yield from self.pack(0)
        while self.tokens:
            yield from self._fill(1 << self.tokens.bit_length() - 1)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, spaces: bool = False,
                   window: int = WINDOW, pool_tokens: int = 1 << 20) -> DataFrame:
    """Pack ``docs`` (doc_id, text) into sequences of at most ``window`` tokens.

    ``tokenizer`` is a tokenizer file every executor can read; ``end_id`` ends
    each document. ``pool_tokens`` bounds the tokens that wait in a task.

    Returns one row per piece of a document: ``ids`` (unsigned 32-bit, little
    endian), its ``start`` in the document, its ``sequence_id`` and ``offset``
    there. Null texts count as empty and yield their end token. Rows that
    repeat a doc_id are packed each; other columns are ignored.
    """
    if window & window - 1:
        raise ValueError("window must be a power of two")

    @returning_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer, spaces)
        packer = _Packer(window, TaskContext.get().partitionId() << 40)
        schema = pa.schema([(n, pa.binary() if n == "ids" else pa.int64())
                            for n in (c.split()[0] for c in PIECES.split(", "))])

        def batch(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

        for block in text_blocks(batches, limit=2 << 20):
            rows = []
            texts = block.column("text").fill_null("").to_pylist()
            for doc_id, ids in zip(block.column("doc_id").to_pylist(), encoder.encode(texts)):
                ids = np.append(ids, np.uint32(end_id))
                whole = len(ids) // window * window
                for at in range(0, whole, window):
                    rows += packer.sequence([(doc_id, at, ids[at:at + window], len(ids))])
                if whole < len(ids):
                    packer.hold((doc_id, whole, ids[whole:].copy(), len(ids)))
            rows += packer.pack(pool_tokens)
            if rows:
                yield batch(rows)
        encoder.shrink()
        if rows := list(packer.finish()):
            yield batch(rows)

    return docs.select("doc_id", "text").mapInArrow(run, PIECES)


def packed_corpus(docs: DataFrame) -> DataFrame:
    """Pack documents with the lower-casing word tokenizer and end id 2."""
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"), end_id=2)


def pack_document_table(spark: SparkSession, base: str) -> DataFrame:
    """Where each piece of every document lies in the packed sequences."""
    return packed_corpus(read_table(spark, base, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset")
