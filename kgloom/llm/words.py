"""Vectorised word scanning over Arrow text columns.

Texts are scanned as UTF-8 bytes in numpy, about a megabyte at a time, so a
task's memory does not depend on how many rows it reads; a single longer text
is scanned whole. Words and runs of words are identified by 64-bit keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_BASE = 0x9E3779B97F4A7C15
_UNBASE = pow(_BASE, -1, 1 << 64)
_powers: dict[str, np.ndarray] = {}


def _byte_table(separators: list[range]) -> np.ndarray:
    """Per byte: 0 for a separator, else the byte with A-Z in lower case, plus one."""
    table = np.arange(1, 257)
    table[65:91] += 32
    for r in separators:
        table[r.start : r.stop] = 0
    return (table % 256).astype(np.uint8)  # 255 never occurs in UTF-8


#: Words between white space: space, tab, line feed, vertical tab, form feed, carriage return.
SPACED = _byte_table([range(9, 14), range(32, 33)])
#: Words of digits, ASCII letters and non-ASCII characters.
ALPHANUMERIC = _byte_table([range(0, 48), range(58, 65), range(91, 97), range(123, 128)])


@dataclass
class Chunk:
    """Some consecutive texts as bytes: text i is ``data[offsets[i]:offsets[i + 1]]``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """The words of a chunk in order: text number, byte range and key."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    key: np.ndarray


def map_text(
    df: DataFrame, text: str, keep: list[str], added: str, fn: Callable[[pa.Array], list[pa.Array]]
) -> DataFrame:
    """``keep`` columns of each row with the ``added`` ones (a DDL list) that ``fn`` computes from the text.

    A null text is passed as an empty one. Nothing is shuffled.
    """
    new = T._parse_datatype_string(added)
    narrow = df.select(*keep, F.coalesce(F.col(text).cast("string"), F.lit("")).alias("_scanned"))
    schema = T.StructType([*narrow.schema.fields[:-1], *new.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [*batch.columns[:-1], *fn(batch.column(batch.num_columns - 1))]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return narrow.mapInArrow(run, schema)


def chunks(texts: pa.Array, max_bytes: int = 1 << 20, max_rows: int = 4000) -> Iterator[Chunk]:
    """The texts in order, in pieces of about ``max_bytes`` that end between texts."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    i = 0
    while i < len(texts):
        j = int(np.searchsorted(offsets, offsets[i] + max_bytes, "right")) - 1
        j = min(max(j, i + 1), i + max_rows, len(texts))
        yield Chunk(i, data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
        i = j


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(name: str, base: int, n: int) -> np.ndarray:
    have = _powers.get(name)
    if have is None or len(have) < n:
        factors = np.full(max(n, 1 << 20), base, np.uint64)
        factors[0] = 1
        have = _powers[name] = np.multiply.accumulate(factors)
    return have[:n]


def find_words(chunk: Chunk, table: np.ndarray) -> Words:
    """Every word of the chunk; a word's key is a polynomial over its lower-cased bytes."""
    code = table[chunk.data]
    inside = code != 0
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = chunk.offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(code))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    sums = np.zeros(len(code) + 1, np.uint64)
    np.cumsum(code * _power("up", _BASE, len(code)), out=sums[1:])
    key = (sums[end] - sums[start]) * _power("down", _UNBASE, len(code) + 1)[start]
    row = np.searchsorted(chunk.offsets, start, "right") - 1
    return Words(row, start, end, mix(key + (end - start).astype(np.uint64)))


def runs(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and key of every run of ``length`` consecutive words of one text."""
    n = len(words.key) - length + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    key = np.full(n, length, np.uint64)
    for j in range(length):
        key = key * np.uint64(_BASE) + words.key[j : j + n]
    first = np.flatnonzero(words.row[:n] == words.row[length - 1 :])
    return first, mix(key[first])
