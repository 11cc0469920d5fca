"""Helpers the corpus operators share: size-checked broadcasts, row blocks of
bounded size, and word hashes over whole Arrow columns."""

from __future__ import annotations

import ctypes
import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from levelcast.session import materialize

# Largest table, in bytes of its values, that is sent to every executor.
BROADCAST_BYTES = 32 << 20

# ASCII white space: the characters between words.
WHITE_SPACE = r"\x20\x09-\x0D"


def _bytes(value: Column, kind: T.DataType) -> Column:
    """About how many bytes ``value`` takes, with all that it holds."""
    if isinstance(kind, T.ArrayType):
        if isinstance(kind.elementType, (T.NumericType, T.BooleanType, T.DatetimeType)):
            size = F.size(value) * 8
        else:
            size = F.aggregate(value, F.lit(0), lambda total, x: (total + _bytes(x, kind.elementType)).cast("int"))
        size = size + 16
    elif isinstance(kind, T.MapType):
        return _bytes(F.map_keys(value), T.ArrayType(kind.keyType)) + _bytes(
            F.map_values(value), T.ArrayType(kind.valueType))
    elif isinstance(kind, T.StructType):
        size = sum((_bytes(value[f.name], f.dataType) for f in kind), F.lit(8))
    else:
        size = F.octet_length(value) + 8 if isinstance(kind, (T.StringType, T.BinaryType)) else F.lit(8)
    return F.when(value.isNull(), F.lit(0)).otherwise(size)


def measured(df: DataFrame) -> DataFrame:
    """Compute ``df`` once; hint a broadcast only if its measured size allows.

    Above ``BROADCAST_BYTES`` the table comes back without a hint, and joins
    with it shuffle both sides.
    """
    df = materialize(df)
    width = sum((_bytes(F.col(f"`{f.name}`"), f.dataType) for f in df.schema), F.lit(16))
    total = df.agg(F.sum(width.cast("long"))).first()[0] or 0
    return F.broadcast(df) if total <= BROADCAST_BYTES else df


def discard(spark: SparkSession, path: str) -> None:
    """Remove an intermediate table that the same run wrote below its own output folder."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)


def text_blocks(batches: Iterator[pa.RecordBatch], column: str = "text",
                limit: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``limit`` bytes of text.

    A single longer text forms a block of its own; no text is cut.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(False), dtype=np.int64)
        start = 0
        while start < len(ends):
            base = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, base + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def returning_memory(run: Callable) -> Callable:
    """``run``, a function over record batches, giving free memory back to the system at its end.

    Python workers live on between the stages of a job, and would keep it. Tasks may meet any
    idle worker, so what an operator remembers in them should be small when its task ends.
    """
    @functools.wraps(run)
    def wrapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        pa.default_memory_pool().release_unused()
        if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
            trim(0)

    return wrapped


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on all input bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = mix64(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xA24BAED4963EE407))
_BYTE_VALUES_LOWER = _BYTE_VALUES.copy()
_BYTE_VALUES_LOWER[65:91] = _BYTE_VALUES[97:123]
_SPACES = np.zeros(256, bool)
_SPACES[[9, 10, 11, 12, 13, 32]] = True


_POWERS = {base: np.ones(1, np.uint64) for base in (_BASE, _INVERSE)}


def _powers(base: int, n: int) -> np.ndarray:
    """base ** 0 to base ** (n - 1) modulo 2 ** 64, kept between calls."""
    if len(_POWERS[base]) < n:
        out = np.full(n, base, np.uint64)
        out[0] = 1
        _POWERS[base] = np.cumprod(out, dtype=np.uint64)
    return _POWERS[base][:n]


def word_places(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of ``data`` (bytes that end in white space) start and end."""
    gap = _SPACES[data]
    edge = np.flatnonzero(gap[1:] != gap[:-1]) + 1
    if not gap[0]:
        edge = np.concatenate([[0], edge])
    starts, ends = edge[0::2], edge[1::2]
    return starts[:len(ends)], ends


def span_hashes(data: np.ndarray, starts: np.ndarray, *ends: np.ndarray, lower: bool = False) -> list[np.ndarray]:
    """Hash the bytes from each start to its end, for every array of ``ends``.

    A hash is a polynomial over the bytes, taken as a difference of running sums.
    """
    values = (_BYTE_VALUES_LOWER if lower else _BYTE_VALUES)[data]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values * _powers(_BASE, len(data)), out=sums[1:])
    scale = _powers(_INVERSE, len(data))[starts]
    return [mix64((sums[end] - sums[starts]) * scale) for end in ends]


def word_hashes(texts: list[bytes], lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word of UTF-8 ``texts``; words are runs without ASCII white space.

    Returns the 64-bit hashes of all words in order and the number of words of
    each text. With ``lower`` the letters A-Z count as a-z.
    """
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    starts, ends = word_places(data)
    hashes, = span_hashes(data, starts, ends, lower=lower)
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    return hashes, np.diff(np.searchsorted(starts, text_ends), prepend=0)
