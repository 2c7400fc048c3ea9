"""Session helpers: where jobs may write intermediate and output tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def workspace_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session with neither set gets a fresh private folder; a
    cluster session must name a shared folder, because executors on other
    machines cannot see a machine-local one.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        spark.sparkContext.setCheckpointDir(conf_dir)
        return conf_dir.rstrip("/")
    ctx_dir = spark.sparkContext.getCheckpointDir()
    if ctx_dir:
        return ctx_dir.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="kgloom-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the workspace for one run of a job."""
    return f"{workspace_dir(spark)}/{name}/{uuid.uuid4().hex}"


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop file system holding ``path`` and the path object."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write one small text file (a header, a marker) on the cluster file system."""
    fs, jpath = hadoop_fs(spark, path)
    stream = fs.create(jpath, True)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def cluster_settings(input_bytes: int, total_cores: int, partition_bytes: int = 512 << 20) -> dict[str, str]:
    """Session settings for a build over ``input_bytes`` of tables on ``total_cores`` cores.

    Shuffles start with enough partitions that each holds about
    ``partition_bytes`` of the input (never fewer than two per core) and
    adaptive execution merges the small ones, splits skewed join partitions
    and broadcasts a join side only once its measured size is under the
    threshold. Scans split files into tasks of a quarter of that size.
    Pass the result to ``SparkSession.builder.config(map=...)``.
    """
    if input_bytes < 0 or total_cores < 1 or partition_bytes < 1:
        raise ValueError("input_bytes must be >= 0, total_cores and partition_bytes >= 1")
    partitions = max(2 * total_cores, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes // 4),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes // 4),
    }
