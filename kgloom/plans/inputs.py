"""Lazy access to a folder of raw tables and the graph records built from them."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kgloom.operators.dedupe import NODE_KEYS, dedupe_edge_records, dedupe_node_records, keep_first, record_order
from kgloom.operators.records import build_edges, build_nodes, edge_map_view, node_map_view, union_all
from kgloom.presets import BIOMEDICAL
from kgloom.sources.catalog import read_table
from kgloom.spec import GraphSchema


class GraphInputs:
    """Raw tables of one folder and the typed records of each class.

    Nothing is computed until a result is used; each accessor returns a lazy
    DataFrame over the table's own scan, so Catalyst prunes columns and
    pushes filters into it. ``overrides`` replaces a table by a DataFrame the
    caller already holds (a stream, a stand-in, a test fixture).
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None,
        schema: GraphSchema = BIOMEDICAL,
        fmt: str = "parquet",
        overrides: dict[str, DataFrame] | None = None,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.fmt = fmt
        self._tables: dict[str, DataFrame] = dict(overrides or {})

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            if self.folder is None:
                raise KeyError(f"no table {name!r} given and no folder to read it from")
            self._tables[name] = read_table(self.spark, self.folder, name, self.fmt)
        return self._tables[name]

    def nodes(self, cls: str, fields: Iterable[str] | None = None) -> DataFrame:
        spec = self.schema.node(cls)
        return build_nodes(self.table(cls), spec, self.schema.registry, self.schema.licences, fields)

    def edges(self, cls: str) -> DataFrame:
        spec = self.schema.edge(cls)
        return build_edges(self.table(cls), spec, self.schema.registry, self.schema.licences)

    def node_view(self, cls: str) -> DataFrame:
        spec = self.schema.node(cls)
        return node_map_view(self.table(cls), spec, self.schema.registry, self.schema.licences)

    def edge_view(self, cls: str) -> DataFrame:
        spec = self.schema.edge(cls)
        return edge_map_view(self.table(cls), spec, self.schema.registry, self.schema.licences)

    def deduped_nodes(self, cls: str) -> DataFrame:
        return dedupe_node_records(self.nodes(cls), self.schema.node(cls))

    def deduped_edges(self, cls: str) -> DataFrame:
        return dedupe_edge_records(self.edges(cls), self.schema.edge(cls))

    def node_names(self, cls: str) -> DataFrame:
        """The id and ``displayName`` of each deduplicated node.

        The columns up to the name in the order of survivors decide which name stays, so no others are shuffled.
        """
        nodes = self.nodes(cls)
        order = record_order(nodes, NODE_KEYS)
        first = keep_first(nodes, NODE_KEYS, order[: order.index("displayName") + 1])
        return first.select("id", "displayName")

    def all_nodes(self, classes: Iterable[str]) -> DataFrame:
        return union_all([self.node_view(c) for c in classes])

    def all_edges(self, classes: Iterable[str]) -> DataFrame:
        return union_all([self.edge_view(c) for c in classes])

    def node_ids(self, classes: Iterable[str]) -> DataFrame:
        """Distinct ids over the named node classes."""
        return union_all([self.nodes(c).select("id") for c in classes]).distinct()


def linked_ends(edges: DataFrame) -> DataFrame:
    """The (src, dst) pairs of edges whose both ends are set."""
    return edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
