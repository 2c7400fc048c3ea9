"""Merging a fresh load into an existing node table by id.

The table is a folder of versions (``version=1``, ``version=2``, ...). A merge
reads the latest version, writes the merged result as the next one and never
rewrites or removes earlier versions, so readers of the old version are not
disturbed and a failed merge leaves the table as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kgloom.session import hadoop_fs

NODE_COLUMNS = ("id", "label", "properties")


def merge_nodes(target: DataFrame | None, fresh: DataFrame) -> DataFrame:
    """Target after merging ``fresh`` (one row per id): fresh rows replace, others stay.

    ``changed`` is true for ids that are new or whose label or properties
    differ from the target. Maps are compared as sorted entry lists.
    """
    fresh = fresh.select(*NODE_COLUMNS)
    if target is None:
        return fresh.withColumn("changed", F.lit(True))
    t = target.select(*[F.col(c).alias(f"t_{c}") for c in NODE_COLUMNS])
    joined = t.join(fresh, t["t_id"] == fresh["id"], "full_outer")
    from_fresh = fresh["id"].isNotNull()
    same = t["t_id"].isNotNull() & t["t_label"].eqNullSafe(fresh["label"]) & (
        F.array_sort(F.map_entries(t["t_properties"])) == F.array_sort(F.map_entries(fresh["properties"]))
    )
    return joined.select(
        F.when(from_fresh, fresh["id"]).otherwise(t["t_id"]).alias("id"),
        F.when(from_fresh, fresh["label"]).otherwise(t["t_label"]).alias("label"),
        F.when(from_fresh, fresh["properties"]).otherwise(t["t_properties"]).alias("properties"),
        (from_fresh & ~F.coalesce(same, F.lit(False))).alias("changed"),
    )


def latest_version(spark: SparkSession, table: str, finished: bool = True) -> int:
    """Highest ``version=N`` folder under ``table``, of those whose write ``finished`` or of all; 0 when there is none."""
    fs, path = hadoop_fs(spark, table)
    if not fs.exists(path):
        return 0
    best = 0
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("version=") and (not finished or fs.exists(status.getPath().suffix("/_SUCCESS"))):
            try:
                best = max(best, int(name.split("=", 1)[1]))
            except ValueError:
                continue
    return best


def read_version(spark: SparkSession, table: str, version: int | None = None) -> DataFrame | None:
    version = latest_version(spark, table) if version is None else version
    if version == 0:
        return None
    return spark.read.parquet(f"{table}/version={version}")


def write_version(df: DataFrame, table: str) -> int:
    """Write ``df`` as the next version of the table; returns its number."""
    spark = df.sparkSession
    version = latest_version(spark, table, finished=False) + 1
    df.write.mode("errorifexists").parquet(f"{table}/version={version}")
    return version


def upsert_nodes(spark: SparkSession, table: str, fresh: DataFrame) -> DataFrame:
    """Merge ``fresh`` into the latest version of ``table`` and write the result as a new version.

    Returns the written version with its ``changed`` flags. Running the same
    merge again writes an equal table with every flag false.
    """
    merged = merge_nodes(read_version(spark, table), fresh)
    version = write_version(merged, table)
    return spark.read.parquet(f"{table}/version={version}")
