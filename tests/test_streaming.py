"""Incremental jobs: stop after part of the input, restart from the checkpoint, compare with batch."""

import os

from pyspark.sql import functions as F

from kgloom.operators.dedupe import keep_first
from kgloom.operators.resolve import resolve_records
from kgloom.streaming.jobs import (
    interaction_edge_table,
    run_to_end,
    start_interaction_edges,
    start_interactor_resolution,
)

PPI = "memberOne string, memberTwo string, type string, methods string, databases string, evidenceTypes string"

BATCH_ONE = [
    ("uniprot.P1", "uniprot.P2", "ProteinInteractsWithProtein", "m2", "biogrid", None),
    ("uniprot.P1", "uniprot.P2", "ProteinInteractsWithProtein", None, "intact", "e"),
    ("uniprot.P2", "uniprot.P1", "ProteinInteractsWithProtein", "m9", None, None),
]
BATCH_TWO = [
    ("uniprot.P1", "uniprot.P2", "ProteinInteractsWithProtein", "m1", "iid", "e|f"),
    ("UNIPROT.P1", "uniprot.P2", "ProteinInteractsWithProtein", "m1", "iid", ""),
    (None, "uniprot.P3", None, "", "x", "y"),
    ("uniprot.P3", "uniprot.P3", "ProteinInteractsWithProtein", "m", "d", "t"),
]


def _write(spark, rows, folder, name):
    spark.createDataFrame(rows, PPI).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def _batch_expected(spark, rows):
    df = spark.createDataFrame(rows, PPI)
    from kgloom.functions.ids import normalize_id
    from kgloom.functions.parse import split_list
    from kgloom.presets.biomedical import REGISTRY

    keyed = df.select(
        F.col("type").alias("label"),
        normalize_id(F.col("memberOne"), REGISTRY).alias("src"),
        normalize_id(F.col("memberTwo"), REGISTRY).alias("dst"),
        "methods", "databases", "evidenceTypes",
    )
    best = keep_first(keyed, ["label", "src", "dst"], ["methods", "databases", "evidenceTypes"])
    rows = best.select("src", "dst", "label", *[split_list(c).alias(c) for c in ("methods", "databases", "evidenceTypes")]).collect()
    return sorted((tuple(r) for r in rows), key=repr)


def test_edge_stream_restart_gives_batch_result(spark, scratch):
    source = os.path.join(scratch, "in")
    _write(spark, BATCH_ONE, source, "part1")
    table, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    run_to_end(start_interaction_edges(spark, f"{source}/*", table, ckpt))
    _write(spark, BATCH_TWO, source, "part2")
    run_to_end(start_interaction_edges(spark, f"{source}/*", table, ckpt))
    got = sorted((tuple(r) for r in interaction_edge_table(spark, table).collect()), key=repr)
    assert got == _batch_expected(spark, BATCH_ONE + BATCH_TWO)


def test_resolution_stream_restart_loses_and_repeats_nothing(spark, scratch):
    cols = "row_id bigint, type string, source string, preferredIdentifierStr string, uniprotName string, preferredName string, pubmedIdStr string, uniqueKey string, ac string"
    rows = [(i, "dna", "intact", f"EBI-{i}", None, None, None, None, None) for i in range(40)]
    source = os.path.join(scratch, "records")
    for k in range(4):
        spark.createDataFrame(rows[k * 10:(k + 1) * 10], cols).coalesce(1).write.parquet(os.path.join(source, f"part{k}"))
    table, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    # A first run that is stopped after one micro-batch, then a restart from its checkpoint.
    first = start_interactor_resolution(spark, f"{source}/*", table, ckpt, available_now=False, max_files_per_trigger=1)
    while first.lastProgress is None or first.lastProgress.get("numInputRows", 0) == 0:
        first.awaitTermination(0.5)
    first.stop()
    run_to_end(start_interactor_resolution(spark, f"{source}/*", table, ckpt, max_files_per_trigger=1))
    got = sorted((tuple(r) for r in spark.read.parquet(table).collect()), key=repr)
    want = sorted((tuple(r) for r in resolve_records(spark.createDataFrame(rows, cols)).collect()), key=repr)
    assert got == want


def test_edge_stream_over_odd_table_equals_batch(spark, scratch):
    from conftest import data_dir

    from kgloom.plans.streams import streamed_interaction_edges

    folder = data_dir("odd")
    got = sorted((tuple(r) for r in streamed_interaction_edges(spark, folder, os.path.join(scratch, "s")).collect()), key=repr)
    raw = [tuple(r) for r in spark.read.parquet(f"{folder}/protein_interacts_with_protein.parquet").select(
        "memberOne", "memberTwo", "type", "methods", "databases", "evidenceTypes").collect()]
    assert got == _batch_expected(spark, raw)


def test_compaction_keeps_the_edge_table_equal(spark, scratch):
    from kgloom.streaming.jobs import compact_interaction_edges

    source = os.path.join(scratch, "in")
    table, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    _write(spark, BATCH_ONE, source, "part1")
    run_to_end(start_interaction_edges(spark, f"{source}/*", table, ckpt))
    assert compact_interaction_edges(spark, table) == 0
    _write(spark, BATCH_TWO, source, "part2")
    run_to_end(start_interaction_edges(spark, f"{source}/*", table, ckpt))
    got = sorted((tuple(r) for r in interaction_edge_table(spark, table).collect()), key=repr)
    assert got == _batch_expected(spark, BATCH_ONE + BATCH_TWO)
    assert compact_interaction_edges(spark, table) == 1
    again = sorted((tuple(r) for r in interaction_edge_table(spark, table).collect()), key=repr)
    assert again == got


def test_compaction_leaves_out_batches_after_an_unfinished_one(spark, scratch):
    from kgloom.streaming.jobs import compact_interaction_edges

    source = os.path.join(scratch, "in")
    table, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    for i, rows in enumerate((BATCH_ONE, BATCH_TWO)):
        _write(spark, rows, source, f"part{i}")
        run_to_end(start_interaction_edges(spark, f"{source}/*", table, ckpt))
    second = next(d for d in os.listdir(table) if d.startswith("attempt=1-"))
    os.rename(f"{table}/{second}/_SUCCESS", f"{table}/{second}/_later")  # as if still being written
    assert compact_interaction_edges(spark, table) == 0
    os.rename(f"{table}/{second}/_later", f"{table}/{second}/_SUCCESS")
    got = sorted((tuple(r) for r in interaction_edge_table(spark, table).collect()), key=repr)
    assert got == _batch_expected(spark, BATCH_ONE + BATCH_TWO)
