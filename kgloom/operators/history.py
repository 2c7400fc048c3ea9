"""Keep the history of records over loads, so that any past load can be read back.

A history row says that a record had one state from the load ``valid_from`` up to, but not
including, ``valid_to``; null means that it still has it. Each load is compared only with the rows
that are still valid. Every version of the history is a table of its own, and none is deleted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kgloom.operators.upsert import read_version, write_version


def merge_load(history: DataFrame | None, records: DataFrame, key: str, state: Sequence[str], load: int) -> DataFrame:
    """The history with one more load, which must be newer than all in it.

    ``records`` has one row per ``key``, which is set. A record whose ``state`` columns
    changed, null being a value, ends one row and starts another; one that is missing ends its
    row, and starts a new one when it returns, even if unchanged.
    """
    fresh = records.select(key, F.struct(*state).alias("new"))
    if history is None:
        none = F.lit(None).cast("int")
        return fresh.select(key, "new.*", F.lit(load).alias("valid_from"), none.alias("valid_to"))
    newest = history.agg(F.max(F.greatest("valid_from", "valid_to"))).first()[0]
    if newest is not None and load <= newest:
        raise ValueError(f"load {load} is not newer than load {newest} of the history")
    valid = history.where(F.col("valid_to").isNull()).select(key, F.struct(*state).alias("old"), "valid_from")
    both = valid.join(fresh, key, "full_outer")
    same = F.col("old").eqNullSafe(F.col("new"))

    def row(values: str, start, end):
        return F.struct(F.col(values).alias("state"), start.cast("int").alias("valid_from"), end.cast("int").alias("valid_to"))

    kept = F.when(F.col("old").isNotNull(), row("old", F.col("valid_from"), F.when(~same, F.lit(load))))
    started = F.when(F.col("new").isNotNull() & ~same, row("new", F.lit(load), F.lit(None)))
    rows = both.select(key, F.explode(F.array_compact(F.array(kept, started))).alias("row"))
    current = rows.select(key, "row.state.*", "row.valid_from", "row.valid_to")
    return history.where(F.col("valid_to").isNotNull()).unionByName(current)


def add_load(spark: SparkSession, table: str, records: DataFrame, key: str, state: Sequence[str], load: int) -> DataFrame:
    """Add a load to the history in the folder ``table`` and return the new history."""
    version = write_version(merge_load(read_version(spark, table), records, key, state, load), table)
    return read_version(spark, table, version)


def records_at(history: DataFrame, load: int) -> DataFrame:
    """The records exactly as that load held them."""
    valid = (F.col("valid_from") <= load) & (F.col("valid_to").isNull() | (F.col("valid_to") > load))
    return history.where(valid).drop("valid_from", "valid_to")
