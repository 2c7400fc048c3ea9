"""Find the places where texts name things, with a search automaton over all names at once."""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kgloom.operators.records import union_all


def plain_text(text: Column) -> Column:
    """Lower case, with one space for every run of white space of any kind."""
    return F.regexp_replace(F.lower(text), r"(?U)\s+", " ")


def find_mentions(texts: DataFrame, names: DataFrame, block_bytes: int = 8 << 20) -> DataFrame:
    """``text_id``, ``name_id``, ``name`` and ``position`` of every whole-word mention, each once.

    ``texts`` has ``text_id`` and ``text``, ``names`` has ``name_id`` and ``name``; both are compared as
    ``plain_text``, names without spaces at either end. A mention has no letter or digit of any script right before or
    after it. Mentions may overlap or lie within each other. Positions count code
    points of the plain text from 1. Null and empty names and texts have no mentions.

    An automaton reads a text once for all names of a block, however many they
    are. ``block_bytes`` bounds the names behind one broadcast; more names are further passes.
    """
    spark = texts.sparkSession
    texts = texts.select("text_id", plain_text(F.col("text")).alias("text")).where(F.col("text") != "").distinct()
    names = names.select("name_id", F.trim(plain_text(F.col("name"))).alias("name")).where(F.col("name") != "").distinct()
    each = names.select("name").distinct()
    blocks = -(-(each.agg(F.sum(F.octet_length("name"))).first()[0] or 0) // block_bytes) or 1
    found = []
    for b in range(blocks):
        automaton = ahocorasick.Automaton()
        for r in each.where(F.pmod(F.xxhash64("name"), F.lit(blocks)) == b).collect():
            automaton.add_word(r["name"], len(r["name"]))
        automaton.make_automaton()
        scan = _scanner(spark.sparkContext.broadcast(automaton))
        text_id = texts.schema["text_id"].dataType.simpleString()
        found.append(texts.mapInArrow(scan, f"text_id {text_id}, name string, position int"))
    return union_all(found).distinct().join(names, "name").select("text_id", "name_id", "name", "position")


def _in_word(text: str, at: int) -> bool:
    return 0 <= at < len(text) and (text[at].isalpha() or text[at].isdecimal())


def _scanner(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = shared.value
        for batch in batches:
            rows, names, positions = [], [], []
            for i, text in enumerate(batch.column(1).to_pylist() if len(automaton) else []):
                for last, length in automaton.iter(text):
                    start = last - length + 1
                    if not _in_word(text, start - 1) and not _in_word(text, last + 1):
                        rows.append(i)
                        names.append(text[start : last + 1])
                        positions.append(start + 1)
            columns = [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(names, pa.string()), pa.array(positions, pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, ["text_id", "name", "position"])

    return run
