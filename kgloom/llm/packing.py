"""Tokenise documents and pack them into training sequences with little padding.

A document's full windows become sequences of their own. The rest is dealt to
windows by multiway Karmarkar-Karp differencing, some hundred windows at a time,
which gives near-equal windows. What exceeds a window's capacity is cut off and
fills the windows with room, so all but the last window of a batch are full.

Every batch is packed by the task that tokenised it: no token is shuffled.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kgloom.llm.differencing import balance

#: How the byte-level vocabulary splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = {"<|endoftext|>": 50256}
_BATCH_WINDOWS = 128
#: White space that the pattern above takes as one piece, and would run out of memory on if it were very long.
_LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


class Tokenizer:
    """The byte-level BPE vocabulary in a file of base64 tokens and their ranks."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in f)}
        self.text = tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=END_OF_TEXT)
        self.piece = tiktoken.Encoding("one-piece", pat_str="(?s:.+)", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        ids: list[int] = []
        at = 0
        for space in _LONG_SPACE.finditer(text):
            # The last character before a word belongs to what follows.
            end = space.end() - (space.end() < len(text))
            ids += self.text.encode(text[at : space.start()], allowed_special="all")
            ids += self.piece.encode(text[space.start() : end])
            at = end
        return ids + self.text.encode(text[at:], allowed_special="all")

    def decode(self, ids: list[int]) -> str:
        return self.text.decode(ids)


@lru_cache
def load_tokenizer(path: str) -> Tokenizer:
    return Tokenizer(path)


def pack_windows(pieces: list[tuple[int, int, int]], capacity: int) -> list[list[tuple[int, int, int]]]:
    """Deal pieces (document, start, length) of less than ``capacity`` to as few windows as can hold them."""
    lengths = np.array([p[2] for p in pieces], np.int64)
    count = -(-int(lengths.sum()) // capacity)
    windows: list[list[tuple[int, int, int]]] = [[] for _ in range(count)]
    if not count:
        return windows
    for piece, w in zip(pieces, balance(lengths, count).tolist(), strict=True):
        windows[w].append(piece)
    spare, room = [], []
    for window in windows:
        over = sum(p[2] for p in window) - capacity
        while over > 0:
            doc, start, length = window.pop()
            cut = min(over, length)
            if cut < length:
                window.append((doc, start, length - cut))
            spare.append((doc, start + length - cut, cut))
            over -= cut
        if over < 0:
            room.append((window, -over))
    for window, free in room:
        while free and spare:
            doc, start, length = spare.pop()
            fill = min(free, length)
            window.append((doc, start, fill))
            if fill < length:
                spare.append((doc, start + fill, length - fill))
            free -= fill
    return windows


def pack_documents(
    docs: DataFrame, tokenizer: str, keep: list[str], text: str = "text", capacity: int = 1024, end_id: int = 0
) -> DataFrame:
    """One row for each piece of a document, with the document's ``keep`` columns.

    ``start`` and ``length`` place the piece in its document of ``doc_tokens``
    ids, the closing ``end_id`` included. ``sequence_id`` and ``offset`` place it in a
    sequence of at most ``capacity`` ids. ``ids`` holds its ids as little-endian
    32-bit integers. Every id is in exactly one piece.

    A null text counts as an empty one, which is its closing id alone. Repeated
    rows are packed each. ``tokenizer`` is the vocabulary file's path on every worker.
    """
    narrow = docs.select(*keep, F.coalesce(F.col(text).cast("string"), F.lit("")).alias("_tokenised"))
    new = "start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"
    schema = T.StructType([*narrow.schema.fields[:-1], *T._parse_datatype_string(new).fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_tokenizer(tokenizer).encode
        sequence = TaskContext.get().partitionId() << 33
        for batch in batches:
            tokens: dict[int, np.ndarray] = {}
            windows: list[list[tuple[int, int, int]]] = []
            rest: list[tuple[int, int, int]] = []
            held = total = 0
            for i, value in enumerate(batch.column(batch.num_columns - 1)):
                ids = encode(value.as_py())
                ids.append(end_id)
                tokens[i] = np.array(ids, "<u4")
                full = len(ids) // capacity * capacity
                windows += [[(i, start, capacity)] for start in range(0, full, capacity)]
                if full < len(ids):
                    rest.append((i, full, len(ids) - full))
                    held += len(ids) - full
                total += len(ids)
                last = i == batch.num_rows - 1
                if last or held >= _BATCH_WINDOWS * capacity or total >= 1 << 21:
                    windows += pack_windows(rest, capacity)
                    yield _rows(batch, windows, tokens, sequence, schema.names)
                    sequence += len(windows)
                    tokens, windows, rest, held, total = {}, [], [], 0, 0

    return narrow.mapInArrow(run, schema)


def _rows(batch: pa.RecordBatch, windows: list, tokens: dict, sequence: int, names: list[str]) -> pa.RecordBatch:
    pieces = []
    for k, window in enumerate(windows):
        offset = 0
        for doc, start, length in window:
            ids = tokens[doc]
            pieces.append((doc, start, length, len(ids), sequence + k, offset, ids[start : start + length].tobytes()))
            offset += length
    doc, *columns = zip(*pieces, strict=True)
    kept = [c.take(pa.array(doc)) for c in batch.columns[:-1]]
    kinds = [*[pa.int64()] * 5, pa.binary()]
    return pa.RecordBatch.from_arrays([*kept, *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))], names)


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
