"""Deterministic deduplication of node and edge records.

The survivor of a key is the row that sorts first when its columns are
compared in declared order, ascending, nulls last. It is found with
``min(struct(...))`` rather than a window: ``min`` is combined on the map
side before the shuffle, so a key that holds a third of all rows is reduced
in every task instead of being sorted in one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kgloom.spec import STR_LIST, EdgeSpec, NodeSpec


def nulls_last_key(columns: Sequence[str]) -> list[Column]:
    """Struct fields that order like ``c1 ASC NULLS LAST, c2 ASC NULLS LAST, ...``."""
    fields = []
    for i, c in enumerate(columns):
        fields.append(F.col(f"`{c}`").isNull().alias(f"n{i}"))
        fields.append(F.col(f"`{c}`").alias(f"v{i}"))
    return fields


def row_digest(df: DataFrame, columns: Sequence[str]) -> Column:
    """A 64-bit hash of a row's columns. Equal rows have equal digests, and others by a chance of 1 in 2^64."""
    fields = []
    for c in columns:
        value = F.col(f"`{c}`")
        fields += [value.isNull(), F.to_json(value) if isinstance(df.schema[c].dataType, T.ArrayType) else value]
    return F.xxhash64(*fields)


def _compared() -> list[Column]:
    return [F.count(F.lit(1)).alias("_rows"), F.min("_digest").alias("_low"), F.max("_digest").alias("_high")]


def key_digests(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key (null parts group together): ``_rows``, the rows sharing it, and ``_same``, whether all are equal.

    Only keys and digests cross the network, reduced in each task beforehand.
    """
    rows = df.select(*[F.col(f"`{k}`") for k in keys], row_digest(df, order).alias("_digest"))
    groups = rows.groupBy(*[F.col(f"`{k}`") for k in keys]).agg(*_compared())
    return groups.select(*[F.col(f"`{k}`") for k in keys], "_rows", (F.col("_low") == F.col("_high")).alias("_same"))


def key_groups(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key (null parts group together): ``_first``, the row first in ``order``
    (ascending, nulls last) as a struct, and ``_rows`` and ``_same`` as in ``key_digests``.

    Rows are variable-length, so Spark aggregates them by sorting, but still
    partially: each task reduces its own rows of a key before the shuffle.
    The duplicate report and the deduplicated records can both be read off
    one such grouping; what a reader leaves out is not computed.
    """
    row = F.struct(*nulls_last_key(order)).alias("_row")
    rows = df.select(*[F.col(f"`{k}`") for k in keys], row, row_digest(df, order).alias("_digest"))
    groups = rows.groupBy(*[F.col(f"`{k}`") for k in keys]).agg(F.min("_row").alias("_first"), *_compared())
    same = (F.col("_low") == F.col("_high")).alias("_same")
    return groups.select(*[F.col(f"`{k}`") for k in keys], "_first", "_rows", same)


def survivors(groups: DataFrame, keys: Sequence[str], order: Sequence[str], count_as: str | None = None) -> DataFrame:
    """The first row of each key group as plain columns, optionally with the rows it stands for."""
    cols = [F.col(f"`{k}`") for k in keys] + [F.col(f"_first.v{i}").alias(c) for i, c in enumerate(order)]
    if count_as:
        cols.append(F.col("_rows").alias(count_as))
    return groups.select(*cols)


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str], count_as: str | None = None) -> DataFrame:
    """One row per key: the row first in ``order`` (ascending, nulls last).

    Null key parts group together. ``order`` must hold every non-key column
    that the result should carry. With ``count_as`` the number of rows sharing
    each key is added under that name.
    """
    return survivors(key_groups(df, keys, order), keys, order, count_as)


NODE_KEYS = ("id",)
EDGE_KEYS = ("label", "src", "dst")


def record_order(df: DataFrame, keys: Sequence[str]) -> list[str]:
    """The survivor order of a record frame: its non-key columns as declared."""
    return [c for c in df.columns if c not in keys]


def dedupe_node_records(nodes: DataFrame, spec: NodeSpec) -> DataFrame:
    """Typed node records, one per id, with the deterministic survivor."""
    return keep_first(nodes, NODE_KEYS, record_order(nodes, NODE_KEYS)).select(*nodes.columns)


def dedupe_edge_records(edges: DataFrame, spec: EdgeSpec) -> DataFrame:
    """Typed edge records, one per (label, src, dst), plus ``merged``: rows sharing the key."""
    out = keep_first(edges, EDGE_KEYS, record_order(edges, EDGE_KEYS), count_as="merged")
    return out.select(*edges.columns, "merged")


def shortest_double_text(value: Column) -> Column:
    """Shortest text that reads back as the same double (``0.5``, ``1e-200``); null for NaN and null.

    That is the text of 15, 16 or 17 digits that first reads back equal, without
    trailing zeros. From 1e-4 up to 1e16 it is written without an exponent.
    """
    longest = F.format_string("%.16e", value)
    # Rounding to 16 digits may miss the one that reads back; cutting the last digit off then finds it.
    tries = [F.format_string("%.14e", value), F.format_string("%.15e", value), F.regexp_replace(longest, r"\de", "e")]
    exact = F.coalesce(*[F.when(t.try_cast("double") == value, t) for t in tries], longest)
    size = F.abs(value)
    plain = F.regexp_replace(exact.try_cast("decimal(38,21)").cast("string"), r"(\.\d+?)0*$", "$1")
    return (
        F.when(value.isNull() | F.isnan(value), F.lit(None))
        .when(size == float("inf"), F.when(value > 0, "inf").otherwise("-inf"))
        .when(value == 0, F.when(value.cast("string").startswith("-"), "-0.0").otherwise("0.0"))
        .when((size >= 1e-4) & (size < 1e16), plain)
        .otherwise(F.regexp_replace(exact, r"\.?0*e", "e"))
    )


def record_text_map(df: DataFrame, spec: NodeSpec | EdgeSpec, provenance: Sequence[str]) -> Column:
    """Map of a typed record's non-null values as text.

    Lists are joined with '|', doubles use their shortest round-trip text and
    integers their decimal digits.
    """
    pairs = []
    for p in spec.properties:
        if p.name not in df.columns:
            continue
        c = F.col(f"`{p.name}`")
        dtype = df.schema[p.name].dataType
        if p.type == STR_LIST or isinstance(dtype, T.ArrayType):
            c = F.array_join(c, "|")
        elif isinstance(dtype, T.DoubleType):
            c = shortest_double_text(c)
        pairs += [F.lit(p.name), c.cast("string")]
    for name in provenance:
        c = F.col(name)
        if isinstance(df.schema[name].dataType, T.ArrayType):
            c = F.array_join(c, "|")
        pairs += [F.lit(name), c.cast("string")]
    return F.map_filter(F.create_map(*pairs), lambda _, v: v.isNotNull())
