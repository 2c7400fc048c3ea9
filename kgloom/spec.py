"""Entity specifications: what a node or edge class looks like in the graph.

A spec is plain configuration. The operators in ``kgloom.operators`` read it to
decide which columns to pick, how to type them and which provenance to stamp,
so the same operators build any graph whose classes are described this way.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field, replace

# Property types understood by the builders.
STR = "str"
STR_LIST = "str[]"
LONG = "long"
DOUBLE = "double"

PROPERTY_TYPES = (STR, STR_LIST, LONG, DOUBLE)


@dataclass(frozen=True)
class Prop:
    """One declared property: its column name and declared type."""

    name: str
    type: str = STR

    def __post_init__(self) -> None:
        if self.type not in PROPERTY_TYPES:
            raise ValueError(f"unknown property type {self.type!r} for {self.name}")


@dataclass(frozen=True)
class NodeSpec:
    """A node class built from one entity table keyed by ``id_column``."""

    name: str
    schema_class: str
    input_label: str
    source: str
    version: str
    properties: tuple[Prop, ...]
    id_column: str = "primaryDomainId"
    forced_namespace: str | None = None
    is_a: str | None = None

    @property
    def property_names(self) -> list[str]:
        return [p.name for p in self.properties]


@dataclass(frozen=True)
class EdgeSpec:
    """An edge class built from one relation table.

    ``ends`` is ``"D"`` for ``sourceDomainId``/``targetDomainId`` tables and
    ``"M"`` for ``memberOne``/``memberTwo`` tables. Provenance is a list of
    (source, version) pairs, kept in order.
    """

    name: str
    schema_class: str
    input_label: str
    ends: str
    sources: tuple[str, ...]
    versions: tuple[str, ...]
    properties: tuple[Prop, ...] = field(default_factory=tuple)
    src_namespace: str | None = None
    dst_namespace: str | None = None
    is_a: str | None = None

    def __post_init__(self) -> None:
        if self.ends not in ("D", "M"):
            raise ValueError(f"ends must be 'D' or 'M', not {self.ends!r}")
        if len(self.sources) != len(self.versions):
            raise ValueError(f"{self.name}: sources and versions differ in length")

    @property
    def end_columns(self) -> tuple[str, str]:
        if self.ends == "D":
            return ("sourceDomainId", "targetDomainId")
        return ("memberOne", "memberTwo")

    @property
    def property_names(self) -> list[str]:
        return [p.name for p in self.properties]


@dataclass(frozen=True)
class GraphSchema:
    """All classes of one graph plus the registry and licence tables it uses."""

    nodes: tuple[NodeSpec, ...]
    edges: tuple[EdgeSpec, ...]
    registry: dict[str, str]
    licences: dict[str, str]

    def node(self, name: str) -> NodeSpec:
        for spec in self.nodes:
            if spec.name == name:
                return spec
        raise KeyError(f"no node class {name!r}")

    def edge(self, name: str) -> EdgeSpec:
        for spec in self.edges:
            if spec.name == name:
                return spec
        raise KeyError(f"no edge class {name!r}")

    def with_fields(
        self, node_fields: Iterable[str] | None = None, edge_fields: Iterable[str] | None = None
    ) -> GraphSchema:
        """The same graph with only the chosen properties; None keeps all.

        A class that declares none of them keeps its id or ends and its provenance.
        An empty choice and a field that no class declares are errors.
        """
        return replace(
            self, nodes=_chosen(self.nodes, node_fields, "node"), edges=_chosen(self.edges, edge_fields, "edge")
        )

    def label_classes(self) -> list[tuple[str, str, str]]:
        """(kind, input label, schema class) for every class."""
        out = [("node", n.input_label, n.schema_class) for n in self.nodes]
        out += [("edge", e.input_label, e.schema_class) for e in self.edges]
        return out


def _chosen(specs: tuple, fields: Iterable[str] | None, kind: str) -> tuple:
    if fields is None:
        return specs
    chosen = set(fields)
    unknown = chosen - {p.name for s in specs for p in s.properties}
    if not chosen or unknown:
        raise ValueError(f"no {kind} class declares {sorted(unknown)}" if unknown else f"no {kind} fields chosen")
    return tuple(replace(s, properties=tuple(p for p in s.properties if p.name in chosen)) for s in specs)
