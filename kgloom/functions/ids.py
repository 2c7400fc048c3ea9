"""Column expressions for identifiers: labels, CURIE normalisation, namespaces.

All of these are built from Spark SQL functions, so they stay inside
whole-stage code generation and need no Python on the executors.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def registry_map(registry: Mapping[str, str]) -> Column:
    """The registry as a literal map column, keyed by lower-cased alias."""
    if not registry:
        return F.create_map().cast("map<string,string>")
    pairs = []
    for alias, prefix in registry.items():
        pairs += [F.lit(alias.lower()), F.lit(prefix)]
    return F.create_map(*pairs)


def _present(raw: Column) -> Column:
    return raw.isNotNull() & (raw != F.lit(""))


def infer_label(raw: str | Column) -> Column:
    """Lower-cased text before the first '.', or null when there is no '.'."""
    raw = _col(raw)
    prefix = F.substring_index(raw, ".", 1)
    return F.when(_present(raw) & raw.contains("."), F.lower(prefix))


def normalize_id(raw: str | Column, registry: Mapping[str, str]) -> Column:
    """Rewrite a dotted ``prefix.local`` id as ``canonical:local``.

    Null or empty gives null. With a '.', the text is split at the first '.';
    an alias found in the registry gives ``canonical + ':' + rest`` and an
    unknown alias gives null. Text without a '.' is returned unchanged.
    """
    raw = _col(raw)
    parts = F.split(raw, r"\.", 2)
    canonical = F.try_element_at(registry_map(registry), F.lower(F.get(parts, 0)))
    dotted = F.when(canonical.isNotNull(), F.concat(canonical, F.lit(":"), F.get(parts, 1)))
    return F.when(~_present(raw), F.lit(None).cast("string")).when(raw.contains("."), dotted).otherwise(raw)


def force_namespace(raw: str | Column, namespace: str, registry: Mapping[str, str]) -> Column:
    """Replace any prefix with ``namespace``.

    The local part is the text between the first and second '.'; anything
    before or after is dropped. Text without a '.' (or null or empty text)
    gives null, as does a namespace unknown to the registry.
    """
    raw = _col(raw)
    canonical = {k.lower(): v for k, v in registry.items()}.get(namespace.lower())
    if canonical is None:
        return F.lit(None).cast("string")
    local = F.get(F.split(raw, r"\."), 1)
    return F.when(_present(raw) & raw.contains("."), F.concat(F.lit(canonical + ":"), local))


def forced_label(raw: str | Column, namespace: str) -> Column:
    """Label of a record whose namespace is forced: the namespace for any non-empty id."""
    raw = _col(raw)
    return F.when(_present(raw), F.lit(namespace))


def licence_lookup(source: str | Column, kind: str | Column, licences: Mapping[str, str]) -> Column:
    """Licence of ``source + '_' + kind``, case-sensitive, defaulting to Unknown."""
    source = _col(source) if not isinstance(source, str) else F.lit(source)
    kind = F.lit(kind) if isinstance(kind, str) else kind
    pairs = []
    for key, value in licences.items():
        pairs += [F.lit(key), F.lit(value)]
    table = F.create_map(*pairs)
    return F.coalesce(F.try_element_at(table, F.concat(source, F.lit("_"), kind)), F.lit("Unknown"))
