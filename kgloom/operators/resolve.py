"""Resolve raw interactor records to canonical ids with an ordered rule pack.

The rule pack becomes a nested ``CASE`` expression: the outer level picks
the record's input type, the inner level tries that type's rules in order.
Every pattern is a literal compiled once per task, and resolution is a few
narrow projections with no shuffle and no Python.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kgloom.presets.interactor_rules import FAMILIES, METADATA_TYPES, PATTERNS, RULES, Rule

# Python-style white space around identifiers, including the separators U+001C..U+001F.
_EDGE_SPACE = r"(?U)^[\s\x{1C}-\x{1F}]+|[\s\x{1C}-\x{1F}]+$"


def stripped(c: Column) -> Column:
    return F.regexp_replace(c, _EDGE_SPACE, "")


def _matches(x: Column, name: str) -> Column:
    # Unicode digit and word classes, like the identifier formats' usual reading.
    return x.rlike("(?U)" + PATTERNS[name])


def _source_test(source: Column, rule: Rule) -> Column:
    if rule.source is None:
        return F.lit(True)
    if isinstance(rule.source, tuple):
        return source.isin(list(rule.source))
    return source == F.lit(rule.source)


def _numbered(rules: Mapping[str, Sequence[Rule]]) -> list[tuple[int, str, Rule]]:
    out = []
    for name, type_rules in rules.items():
        for rule in type_rules:
            out.append((len(out) + 1, name, rule))
    return out


def _constant(value, spark_type: str) -> Column:
    """A constant of a nested type, built in one step and folded into the plan."""
    return F.from_json(F.lit(json.dumps(value)), spark_type)


def _lookup(values: Sequence, index: Column, element_type: str = "string") -> Column:
    """``values[index - 1]`` from a constant array; null for a null index."""
    return F.get(_constant(list(values), f"array<{element_type}>"), index - 1)


def _candidates(numbered: list[tuple[int, str, Rule]]) -> tuple[dict[str, list[int]], dict[str, list[int]]]:
    """Rule numbers to try, in order, per (type, source) and per type for other sources."""
    by_key: dict[str, list[int]] = {}
    any_source: dict[str, list[int]] = {}
    sources: dict[str, set[str]] = {}
    for _, name, rule in numbered:
        if rule.source is not None:
            names = rule.source if isinstance(rule.source, tuple) else (rule.source,)
            sources.setdefault(name, set()).update(names)
    for number, name, rule in numbered:
        if rule.source is None:
            any_source.setdefault(name, []).append(number)
            for src in sources.get(name, ()):
                by_key.setdefault(f"{name}\u0000{src}", []).append(number)
        else:
            names = rule.source if isinstance(rule.source, tuple) else (rule.source,)
            for src in names:
                by_key.setdefault(f"{name}\u0000{src}", []).append(number)
    return by_key, any_source


def _int_list_map(table: dict[str, list[int]]) -> Column:
    return _constant(table, "map<string,array<int>>")


def with_resolution(records: DataFrame, rules: Mapping[str, Sequence[Rule]] = RULES) -> DataFrame:
    """The records plus ``resolved_id`` and ``resolved_type``.

    Three narrow projections. First the stripped identifier and one flag per
    identifier format, so each format is tested once per record. Then the
    number of the first rule that holds: the rules to try for the record's
    (type, source) come from a literal map, and the first whose pattern flag
    and equality test pass is kept. Last, the id and type that rule makes,
    read from literal arrays indexed by rule number. All tables are
    constants folded into the plan, so the generated code stays small however
    many rules the pack has.
    """
    numbered = _numbered(rules)
    used = sorted({r.pattern for _, _, r in numbered if r.pattern} | {"EBI"})
    raw = F.col("preferredIdentifierStr")
    flagged = records.withColumn("_x", stripped(raw)).withColumns(
        {f"_m_{p}": _matches(F.col("_x"), p) for p in used}
    )
    in_type = F.col("type")
    by_key, any_source = _candidates(numbered)
    key = F.concat(in_type, F.lit("\u0000"), F.col("source"))
    tried = F.coalesce(
        F.try_element_at(_int_list_map(by_key), key),
        F.try_element_at(_int_list_map(any_source), in_type),
    )
    # Per rule: index of its format flag (0: no test), the text it must equal
    # and whether that text is the preferred name rather than the identifier.
    pattern_index = [used.index(r.pattern) + 1 if r.pattern else 0 for _, _, r in numbered]
    equals = [r.equals for _, _, r in numbered]
    on_name = [r.column == "preferredName" for _, _, r in numbered]
    flags = F.array(F.lit(True), *[F.coalesce(F.col(f"_m_{p}"), F.lit(False)) for p in used])

    def holds(n: Column) -> Column:
        flag = F.get(flags, _lookup(pattern_index, n, "int"))
        wanted = _lookup(equals, n)
        target = F.when(_lookup(on_name, n, "boolean"), F.col("preferredName")).otherwise(F.col("_x"))
        equal_ok = wanted.isNull() | F.coalesce(target == wanted, F.lit(False))
        return flag & equal_ok

    first = F.get(F.filter(tried, holds), 0)
    no_identifier = raw.isNull() | (raw == F.lit(""))
    rule_no = F.when(no_identifier | in_type.isin(list(METADATA_TYPES)), F.lit(None).cast("int")).otherwise(first)
    numbered_df = flagged.withColumn("_rule", rule_no)

    kinds = [r.make[0] for _, _, r in numbered]
    arg1 = [r.make[1] if len(r.make) > 1 else None for _, _, r in numbered]
    arg2 = [r.make[2] if len(r.make) > 2 else None for _, _, r in numbered]
    out_types = [r.out_type for _, _, r in numbered]
    rule = F.col("_rule")
    kind, a1, a2 = _lookup(kinds, rule), _lookup(arg1, rule), _lookup(arg2, rule)
    x = F.col("_x")
    needs_name = (kind == F.lit("column")) & F.col("uniprotName").isNull()
    made = (
        F.when(kind == "prefix", F.concat(a1, x))
        .when(kind == "bare", x)
        .when(kind == "replace", F.replace(x, a1, a2))
        .when(kind == "column", F.concat(a1, F.col("uniprotName")))
        .when(kind == "const", a1)
    )
    pub = F.col("pubmedIdStr")
    ac = F.col("ac")
    metadata_id = (
        F.when(in_type == "GraphPublication", F.when(pub.isNotNull() & (pub != ""), F.concat(F.lit("pubmed:"), pub)))
        .when(in_type.isin("GraphOrganism", "GraphExperiment"), F.col("uniqueKey"))
        .when(in_type == "GraphEvidenceType", F.when(_matches(ac, "EBI"), F.concat(F.lit("intact:"), ac)))
    )
    resolved_id = F.when(in_type.isin(list(METADATA_TYPES)), metadata_id).when(~needs_name, made)
    resolved_type = F.when(needs_name, in_type).otherwise(F.coalesce(_lookup(out_types, rule), in_type))
    out = numbered_df.withColumns({"resolved_id": resolved_id, "resolved_type": resolved_type})
    return out.drop("_x", "_rule", *[f"_m_{p}" for p in used])


def resolve_records(records: DataFrame, rules: Mapping[str, Sequence[Rule]] = RULES) -> DataFrame:
    """row_id, id, type for every record."""
    return with_resolution(records, rules).select(
        "row_id", F.col("resolved_id").alias("id"), F.col("resolved_type").alias("type")
    )


def resolve_family(records: DataFrame, family: str) -> DataFrame:
    """Resolution of the records whose input type belongs to one family."""
    types = list(FAMILIES[family])
    return resolve_records(records.where(F.col("type").isin(types)))


def unresolved_counts(records: DataFrame) -> DataFrame:
    """Records left without an id, per raw (type, source)."""
    return (
        with_resolution(records)
        .where(F.col("resolved_id").isNull())
        .groupBy("type", "source")
        .agg(F.count(F.lit(1)).alias("unresolved"))
    )


def resolution_profile(records: DataFrame) -> DataFrame:
    """Records, resolved records and distinct ids per (input type, refined type).

    Resolution is computed in the same pass as the input type, so no join
    back by row id is needed.
    """
    resolved = with_resolution(records).select(
        F.col("type").alias("input_type"), F.col("resolved_type").alias("refined_type"), F.col("resolved_id").alias("id")
    )
    return resolved.groupBy("input_type", "refined_type").agg(
        F.count(F.lit(1)).alias("records"),
        F.count("id").alias("resolved"),
        F.count_distinct("id").alias("distinct_ids"),
    )
