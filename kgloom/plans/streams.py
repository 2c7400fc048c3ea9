"""Run the incremental jobs over a folder's tables to completion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kgloom.plans.inputs import GraphInputs
from kgloom.presets.biomedical import SCHEMA
from kgloom.session import run_dir
from kgloom.streaming.jobs import (
    interaction_edge_table,
    read_stream,
    run_to_end,
    start_interaction_edges,
    start_interactor_resolution,
    start_linked_edges,
)


def streamed_interaction_edges(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Deduplicated interaction edges built incrementally from the interaction table's files."""
    out = out or run_dir(spark, "stream-edges")
    query = start_interaction_edges(
        spark, f"{folder}/protein_interacts_with_protein.parquet", f"{out}/table", f"{out}/checkpoint"
    )
    run_to_end(query)
    return interaction_edge_table(spark, f"{out}/table")


def streamed_interactor_resolution(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Interactor records resolved incrementally as their files arrive."""
    out = out or run_dir(spark, "stream-resolve")
    query = start_interactor_resolution(
        spark, f"{folder}/interactor_records.parquet", f"{out}/table", f"{out}/checkpoint"
    )
    run_to_end(query)
    return spark.read.parquet(f"{out}/table")


def streamed_linked_targets(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Drug-target edges whose drug and protein have both arrived, from the three tables' files.

    Calling it again with the same ``out`` goes on with the files that came since.
    """
    out = out or run_dir(spark, "stream-linked")
    names = ("drug", "protein", "drug_has_target")
    g = GraphInputs(spark, None, SCHEMA, overrides={n: read_stream(spark, f"{folder}/{n}.parquet") for n in names})
    edges, drugs, proteins = g.edges("drug_has_target"), g.nodes("drug"), g.nodes("protein")
    run_to_end(start_linked_edges(edges, drugs, proteins, f"{out}/table", f"{out}/checkpoint"))
    return spark.read.schema("src string, dst string, label string").parquet(f"{out}/table")
