"""kgloom: build, check and query a typed, provenance-stamped knowledge graph with Spark."""

__version__ = "0.1.0"
