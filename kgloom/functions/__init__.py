"""Column-level building blocks used by the operators."""

from kgloom.functions.ids import (
    force_namespace,
    forced_label,
    infer_label,
    licence_lookup,
    normalize_id,
    registry_map,
)
from kgloom.functions.parse import empty_to_null, parse_double, parse_long, split_list, strip_space

__all__ = [
    "empty_to_null",
    "force_namespace",
    "forced_label",
    "infer_label",
    "licence_lookup",
    "normalize_id",
    "parse_double",
    "parse_long",
    "registry_map",
    "split_list",
    "strip_space",
]
