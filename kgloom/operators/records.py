"""Entity and relation tables to typed, provenance-stamped graph records.

Every builder here is a single projection (plus a filter for nodes): no
shuffle, no Python, so a node or edge table of any size streams through one
whole-stage-codegen stage per scan partition.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kgloom.functions.ids import force_namespace, forced_label, infer_label, licence_lookup, normalize_id
from kgloom.functions.parse import empty_to_null, parse_double, parse_long, split_list
from kgloom.spec import DOUBLE, LONG, STR_LIST, EdgeSpec, NodeSpec, Prop

PROVENANCE = ("version", "source", "licence")
EDGE_PROVENANCE = ("source", "version", "licence")


def raw_column(df: DataFrame, name: str) -> Column:
    """The named column, or a typed null when the table lacks it."""
    if name in df.columns:
        return F.col(f"`{name}`")
    return F.lit(None).cast("string")


def typed_value(df: DataFrame, prop: Prop, integer_zero_fraction: bool = False) -> Column:
    """The raw text of a property converted to its declared type."""
    raw = raw_column(df, prop.name)
    if prop.type == STR_LIST:
        return split_list(raw)
    if prop.type == LONG:
        return parse_long(raw, allow_zero_fraction=integer_zero_fraction)
    if prop.type == DOUBLE:
        return parse_double(raw)
    return empty_to_null(raw)


def select_properties(spec: NodeSpec | EdgeSpec, fields: Iterable[str] | None) -> tuple[Prop, ...]:
    """The declared properties kept by a field selection, in declared order.

    ``None`` keeps all of them. Fields the class does not declare are ignored;
    a selection that keeps nothing is an error.
    """
    if fields is None:
        return spec.properties
    chosen = set(fields)
    kept = tuple(p for p in spec.properties if p.name in chosen)
    if not kept:
        raise ValueError(f"no declared property of {spec.name!r} selected from {sorted(chosen)!r}")
    return kept


def node_id_and_label(df: DataFrame, spec: NodeSpec, registry: Mapping[str, str]) -> tuple[Column, Column]:
    raw = raw_column(df, spec.id_column)
    if spec.forced_namespace:
        return force_namespace(raw, spec.forced_namespace, registry), forced_label(raw, spec.forced_namespace)
    return normalize_id(raw, registry), infer_label(raw)


def end_id(raw: Column, namespace: str | None, registry: Mapping[str, str]) -> Column:
    if namespace:
        return force_namespace(raw, namespace, registry)
    return normalize_id(raw, registry)


def node_provenance_columns(spec: NodeSpec, licences: Mapping[str, str]) -> list[Column]:
    return [
        F.lit(spec.version).alias("version"),
        F.lit(spec.source).alias("source"),
        licence_lookup(spec.source, "node", licences).alias("licence"),
    ]


def edge_provenance_columns(spec: EdgeSpec, licences: Mapping[str, str]) -> list[Column]:
    return [
        F.array(*[F.lit(s) for s in spec.sources]).alias("source"),
        F.array(*[F.lit(v) for v in spec.versions]).alias("version"),
        F.array(*[licence_lookup(s, "edge", licences) for s in spec.sources]).alias("licence"),
    ]


def identified(id_col: str = "id") -> Column:
    return F.col(id_col).isNotNull() & (F.col(id_col) != F.lit(""))


def build_nodes(
    df: DataFrame,
    spec: NodeSpec,
    registry: Mapping[str, str],
    licences: Mapping[str, str],
    fields: Iterable[str] | None = None,
) -> DataFrame:
    """Typed node records: id, label, declared properties, version, source, licence.

    Rows whose id normalises to null or empty are dropped; repeated ids stay
    (``dedupe_nodes`` decides between them).
    """
    props = select_properties(spec, fields)
    node_id, label = node_id_and_label(df, spec, registry)
    cols = [node_id.alias("id"), label.alias("label")]
    cols += [typed_value(df, p).alias(p.name) for p in props]
    cols += node_provenance_columns(spec, licences)
    return df.select(*cols).where(identified())


def build_edges(
    df: DataFrame,
    spec: EdgeSpec,
    registry: Mapping[str, str],
    licences: Mapping[str, str],
    fields: Iterable[str] | None = None,
) -> DataFrame:
    """Typed edge records: src, dst, label, declared properties, provenance lists.

    One record per input row. Ends that do not resolve stay null and the
    label is the row's ``type`` text exactly as given.
    """
    props = spec.properties if fields is None or not spec.properties else select_properties(spec, fields)
    a, b = spec.end_columns
    cols = [
        end_id(raw_column(df, a), spec.src_namespace, registry).alias("src"),
        end_id(raw_column(df, b), spec.dst_namespace, registry).alias("dst"),
        raw_column(df, "type").alias("label"),
    ]
    cols += [typed_value(df, p, integer_zero_fraction=True).alias(p.name) for p in props]
    cols += edge_provenance_columns(spec, licences)
    return df.select(*cols)


def _map_of_present(entries: Sequence[tuple[str, Column]]) -> Column:
    pairs = []
    for name, value in entries:
        pairs += [F.lit(name), value.cast("string")]
    m = F.create_map(*pairs)
    return F.map_filter(m, lambda _, v: v.isNotNull() & (v != F.lit("")))


def node_map_view(df: DataFrame, spec: NodeSpec, registry: Mapping[str, str], licences: Mapping[str, str]) -> DataFrame:
    """Generic node records: class, id, label and a map of present raw property texts.

    Provenance is part of the map. Empty texts are absent.
    """
    node_id, label = node_id_and_label(df, spec, registry)
    entries = [(p.name, raw_column(df, p.name)) for p in spec.properties]
    entries += [
        ("version", F.lit(spec.version)),
        ("source", F.lit(spec.source)),
        ("licence", licence_lookup(spec.source, "node", licences)),
    ]
    return df.select(
        F.lit(spec.name).alias("class"),
        node_id.alias("id"),
        label.alias("label"),
        _map_of_present(entries).alias("properties"),
    ).where(identified())


def edge_map_view(df: DataFrame, spec: EdgeSpec, registry: Mapping[str, str], licences: Mapping[str, str]) -> DataFrame:
    """Generic edge records: class, src, dst, label and a map of present raw texts.

    Numbers keep their raw text and lists stay unsplit; the provenance lists
    are joined with '|'.
    """
    a, b = spec.end_columns
    entries = [(p.name, raw_column(df, p.name)) for p in spec.properties]
    prov = edge_provenance_columns(spec, licences)
    entries += [(name, F.array_join(col, "|")) for name, col in zip(EDGE_PROVENANCE, prov)]
    return df.select(
        F.lit(spec.name).alias("class"),
        end_id(raw_column(df, a), spec.src_namespace, registry).alias("src"),
        end_id(raw_column(df, b), spec.dst_namespace, registry).alias("dst"),
        raw_column(df, "type").alias("label"),
        _map_of_present(entries).alias("properties"),
    )


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Bag union by column name."""
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def sparse_properties(df: DataFrame, spec: NodeSpec) -> DataFrame:
    """One row per (raw row, declared property) whose raw text is neither null nor empty."""
    entries = F.array(
        *[
            F.struct(F.lit(p.name).alias("property"), raw_column(df, p.name).alias("value"))
            for p in spec.properties
        ]
    )
    return (
        df.select(raw_column(df, spec.id_column).alias("row"), F.inline(entries))
        .where(F.col("value").isNotNull() & (F.col("value") != F.lit("")))
    )


def unidentified_nodes(df: DataFrame, spec: NodeSpec, registry: Mapping[str, str]) -> DataFrame:
    """Rows dropped for lack of an id, counted per raw id text."""
    node_id, _ = node_id_and_label(df, spec, registry)
    raw = raw_column(df, spec.id_column)
    return (
        df.select(raw.alias("raw"), node_id.alias("id"))
        .where(F.col("id").isNull() | (F.col("id") == F.lit("")))
        .groupBy("raw")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(spec.name).alias("table"), "raw", "rows")
    )


def edge_endpoints(df: DataFrame, spec: EdgeSpec, registry: Mapping[str, str]) -> DataFrame:
    """Raw and normalised ends of every relation row."""
    a, b = spec.end_columns
    raw_a, raw_b = raw_column(df, a), raw_column(df, b)
    return df.select(
        F.lit(spec.name).alias("class"),
        raw_a.alias("raw_src"),
        raw_b.alias("raw_dst"),
        end_id(raw_a, spec.src_namespace, registry).alias("src"),
        end_id(raw_b, spec.dst_namespace, registry).alias("dst"),
    )
