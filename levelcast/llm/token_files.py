"""Token files: Parquet tables of token ids in document order.

A file holds whole documents in ascending order of doc_id. ``ids`` is a list
column with a dictionary (a tokenizer's ids fit one), so an id takes as many
bits as the file's own vocabulary needs. Row groups are kept small and carry
page indexes: a reader that selects a few documents, or only the lengths,
touches only their pages.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from levelcast.llm.common import text_blocks
from levelcast.llm.tokens import tokenizer_path, word_encoder
from levelcast.session import new_output_dir
from levelcast.sources.tables import read_table

FILE_OPTIONS = {
    "compression": "zstd",
    "parquet.enable.dictionary": "true",
    "parquet.writer.version": "PARQUET_2_0",     # delta encoding where no dictionary fits
    "parquet.block.size": str(16 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "1000",
}

STORED = "doc_id long, part int, part_start long, n_tokens long, ids array<int>"


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int,
                      spaces: bool = True) -> None:
    """Encode every text of ``docs`` (doc_id, text) and write its ids to ``path``.

    Each document ends with ``end_id``; null texts count as empty. Rows that
    repeat a doc_id are stored each, ordered by text; a null doc_id comes
    first. Other columns are ignored. ``path`` must not exist yet.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, start = word_encoder(tokenizer, spaces), TaskContext.get().partitionId(), 0
        for block in text_blocks(batches, limit=2 << 20):
            ids = encoder.encode(block.column("text").fill_null("").to_pylist())
            sizes = np.array([len(x) + 1 for x in ids], np.int64)
            ends = np.cumsum(sizes)
            flat = np.full(ends[-1], end_id, np.int32)
            for x, end, size in zip(ids, ends, sizes):
                flat[end - size:end - 1] = x
            lists = pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), pa.array(flat))
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id").cast(pa.int64()), pa.array(np.full(len(ids), part, np.int32)),
                 pa.array(start + ends - sizes), pa.array(sizes), lists],
                names=[c.split()[0] for c in STORED.split(", ")])
            start += int(ends[-1])

    docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text").mapInArrow(run, STORED).write.options(**FILE_OPTIONS).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents: doc_id, start, n_tokens, ids.

    ``start`` is the number of ids of all documents before. Columns that are
    not used, and documents that a filter on doc_id excludes, are not read.
    """
    stored = spark.read.schema(STORED).parquet(path)
    # One row per written file, so this table is as small as the list of files.
    parts = stored.groupBy("part").agg(F.sum("n_tokens").alias("part_tokens")).select(
        "part", (F.sum("part_tokens").over(Window.orderBy("part")) - F.col("part_tokens"))
        .alias("before"))
    return stored.join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("before") + F.col("part_start")).alias("start"), "n_tokens", "ids")


def with_ids_crc32(tokens: DataFrame) -> DataFrame:
    """Replace ``ids`` by the CRC-32 of the ids as little-endian 32-bit integers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            flat = ids.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False)
            ends = ids.offsets.to_numpy()
            sums = [zlib.crc32(flat[a:b]) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sums, pa.int64())],
                                             names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.select("doc_id", "start", "n_tokens", "ids").mapInArrow(
        run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_table(spark: SparkSession, base: str) -> DataFrame:
    """Write every document's byte-level token ids, and report what the files hold."""
    path = new_output_dir(spark, "token-files")
    write_token_files(read_table(spark, base, "documents"), path,
                      tokenizer_path("byte_bpe_50k.json"), end_id=0)
    return with_ids_crc32(read_token_files(spark, path))
