"""Incremental builds over tables read as streams of files.

All jobs keep their progress in a checkpoint folder, so a stopped job
restarts where it left off. Their sinks are idempotent per micro-batch: a
replayed batch either adds rows that cannot change the result or is skipped
by the file sink's commit log. None deletes files, and only the linked
edges keep state between batches.
Run them with ``availableNow`` to process what has arrived and stop, or with
a processing-time trigger to keep up with new files.
"""

from __future__ import annotations

import itertools
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kgloom.functions.ids import normalize_id
from kgloom.functions.parse import split_list
from kgloom.operators.dedupe import nulls_last_key
from kgloom.operators.resolve import resolve_records
from kgloom.presets.biomedical import REGISTRY
from kgloom.session import hadoop_fs
from kgloom.sources.catalog import normalize_headers

EDGE_KEY = ("label", "src", "dst")
LIST_COLUMNS = ("methods", "databases", "evidenceTypes")


def read_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A parquet table (a folder of files, or one file) read as a stream of its files.

    A single file is watched through its folder, with a file-name filter, as
    a file stream source lists folders.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    fs, jpath = hadoop_fs(spark, path)
    if fs.exists(jpath) and fs.getFileStatus(jpath).isFile():
        reader = reader.option("pathGlobFilter", jpath.getName())
        path = jpath.getParent().toString()
    return normalize_headers(reader.parquet(path), "stream")


def _interaction_candidates(raw: DataFrame) -> DataFrame:
    """Per relation row: its key (label, normalised ends) and the raw list texts to choose by."""
    return raw.select(
        F.col("type").alias("label"),
        normalize_id(F.col("memberOne"), REGISTRY).alias("src"),
        normalize_id(F.col("memberTwo"), REGISTRY).alias("dst"),
        *[F.col(c) for c in LIST_COLUMNS],
    )


def interaction_edges_update(raw: DataFrame) -> DataFrame:
    """Per edge key in ``raw``: the smallest raw list texts (nulls last).

    The smallest of the per-batch smallest rows is the smallest overall, so
    batches can be reduced on their own and combined when read.
    """
    rows = _interaction_candidates(raw)
    best = F.min(F.struct(*nulls_last_key(LIST_COLUMNS))).alias("_s")
    return rows.groupBy(*EDGE_KEY).agg(best)


def start_interaction_edges(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the incremental interaction-edge build.

    Each micro-batch reduces its own rows to one per edge key and writes them
    to a new folder ``table/attempt=<batch id>-<unique>``; a batch replayed
    after a failure reads the same files and writes the same rows again,
    which cannot change the smallest row per key. No state is kept
    between batches, so nothing grows with the number of distinct keys; the
    current edge table is the smallest row per key over all batches, read by
    ``interaction_edge_table``.
    """
    raw = read_stream(spark, source, max_files_per_trigger)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # A replayed batch adds a second, equal copy under a new attempt
        # folder; the smallest row per key is the same either way, so nothing
        # is ever deleted.
        folder = f"{table}/attempt={batch_id}-{uuid.uuid4().hex}"
        interaction_edges_update(batch).write.mode("errorifexists").parquet(folder)

    writer = raw.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


COMPACTED = "_compacted"


def _batch_number(attempt: str) -> int:
    return int(attempt.split("=", 1)[1].split("-", 1)[0])


def _latest_compaction(spark: SparkSession, table: str) -> tuple[int, str] | None:
    """(last batch covered, folder) of the newest finished compaction, if any (a file listing)."""
    fs, path = hadoop_fs(spark, f"{table}/{COMPACTED}")
    if not fs.exists(path):
        return None
    best = None
    for status in fs.listStatus(path):
        folder = status.getPath()
        if status.isDirectory() and folder.getName().startswith("upto=") and fs.exists(folder.suffix("/_SUCCESS")):
            upto = _batch_number(folder.getName())
            if best is None or upto > best[0]:
                best = (upto, folder.toString())
    return best


def _reduced_rows(spark: SparkSession, table: str, unbroken: bool = False) -> tuple[DataFrame | None, int]:
    """Per-key rows of every finished batch not yet compacted, unioned with the newest compaction.

    With ``unbroken``, only batches before the first one that is unfinished or missing.

    Returns the rows (None when there are none) and the last batch number they cover (-1 for none).
    """
    schema = "label string, src string, dst string, _s struct<n0:boolean,v0:string,n1:boolean,v1:string,n2:boolean,v2:string>"
    latest = _latest_compaction(spark, table)
    parts, upto = [], -1
    if latest is not None:
        upto = latest[0]
        parts.append(spark.read.schema(schema).parquet(latest[1]))
    fs, path = hadoop_fs(spark, table)
    attempts = []
    if fs.exists(path):
        for status in fs.listStatus(path):
            name = status.getPath().getName()
            finished = name.startswith("attempt=") and fs.exists(status.getPath().suffix("/_SUCCESS"))
            if finished and _batch_number(name) > upto:
                attempts.append((_batch_number(name), status.getPath().toString()))
    if unbroken:
        numbers = {n for n, _ in attempts}
        end = next(n for n in itertools.count(upto + 1) if n not in numbers)
        attempts = [a for a in attempts if a[0] < end]
    if attempts:
        parts.append(spark.read.schema(schema).parquet(*[folder for _, folder in attempts]))
        upto = max(upto, max(n for n, _ in attempts))
    if not parts:
        return None, upto
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows.groupBy(*EDGE_KEY).agg(F.min("_s").alias("_s")), upto


def compact_interaction_edges(spark: SparkSession, table: str) -> int:
    """Fold the batches finished so far into one new compaction folder; returns the last batch it covers.

    A batch that is still being written, and any after it, are left for a later compaction.

    Readers then scan the newest compaction plus the batches after it.
    Nothing is deleted: older batches and compactions stay, ignored by
    readers, so a running stream and a reader are never disturbed.
    """
    rows, upto = _reduced_rows(spark, table, unbroken=True)
    if rows is not None:
        rows.write.mode("errorifexists").parquet(f"{table}/{COMPACTED}/upto={upto}-{uuid.uuid4().hex}")
    return upto


def interaction_edge_table(spark: SparkSession, table: str) -> DataFrame:
    """The edge table: for each key the smallest row over all batches, lists split."""
    rows, _ = _reduced_rows(spark, table)
    if rows is None:
        raise FileNotFoundError(f"no batches under {table}")
    return rows.select(
        "src",
        "dst",
        "label",
        *[split_list(F.col(f"_s.v{i}")).alias(c) for i, c in enumerate(LIST_COLUMNS)],
    )


def start_interactor_resolution(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start resolving interactor records as they arrive, appending to a parquet table.

    Each record resolves on its own values, so the job is stateless; the file
    sink's commit log makes each batch's files appear exactly once.
    """
    resolved = resolve_records(read_stream(spark, source, max_files_per_trigger))
    writer = resolved.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start(table)


def start_linked_edges(
    edges: DataFrame, sources: DataFrame, targets: DataFrame, table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append each distinct edge (``src``, ``dst``, ``label``) to a parquet table once both its nodes have arrived.

    All three are streams; ``sources`` and ``targets`` hold the ``id`` of nodes. An edge that comes
    before its nodes waits in the joins' state, as long as it takes, and a late node
    releases it. Repeats are dropped before the joins, so whatever the order and the batches,
    every edge is written once. The state is part of the checkpoint. It keeps every distinct edge and node id, as any
    of them may still be needed; for very many, use the RocksDB state store.
    """
    edges = edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull()).select("src", "dst", "label").dropDuplicates()
    sources, targets = (n.where(F.col("id") != "").select(F.col("id").alias(end)).dropDuplicates() for n, end in ((sources, "src"), (targets, "dst")))
    linked = edges.join(sources, "src").join(targets, "dst").select("src", "dst", "label")
    writer = linked.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start(table)


def waiting_edges(edges: DataFrame, released: DataFrame) -> DataFrame:
    """The distinct edges with both ends set that are not released yet; both are ordinary tables."""
    asked = edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull()).select("src", "dst", "label").distinct()
    same = [asked[c].eqNullSafe(released[c]) for c in ("src", "dst", "label")]
    return asked.join(released, same, "left_anti")


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish, however long it takes; raise its error if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
