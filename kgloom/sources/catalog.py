"""Loading raw entity and relation tables with normalised headers."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kgloom.sources.csv import scan_csv


def header_name(raw: str) -> str:
    """A raw typed header as a plain property name.

    The name is cut before its first ':' and every '.' becomes '_', so
    ``blast12.evalue:double`` gives ``blast12_evalue`` and ``:LABEL`` gives ''.
    """
    return raw.split(":", 1)[0].replace(".", "_")


def header_plan(table: str, columns: list[str]) -> list[tuple[int, str, str, bool]]:
    """(position, raw, name, kept) for each column; fails on a case-insensitive collision."""
    plan = []
    seen: dict[str, str] = {}
    for position, raw in enumerate(columns, start=1):
        name = header_name(raw)
        kept = name != ""
        if kept:
            key = name.lower()
            if key in seen:
                raise ValueError(
                    f"table {table!r}: headers {seen[key]!r} and {raw!r} both become {name!r} ignoring case"
                )
            seen[key] = raw
        plan.append((position, raw, name, kept))
    return plan


def normalize_headers(df: DataFrame, table: str = "table") -> DataFrame:
    """Rename every column to its plain name in one projection, dropping empty names."""
    plan = header_plan(table, df.columns)
    cols = [F.col(f"`{raw}`").alias(name) for _, raw, name, kept in plan if kept]
    return df.select(*cols)


def header_report(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per column of each table: table, position, raw, name, kept."""
    rows = []
    for table, df in tables.items():
        for position, raw, name, kept in header_plan(table, df.columns):
            rows.append((table, position, raw, name, kept))
    schema = T.StructType(
        [
            T.StructField("table", T.StringType()),
            T.StructField("position", T.IntegerType()),
            T.StructField("raw", T.StringType()),
            T.StructField("name", T.StringType()),
            T.StructField("kept", T.BooleanType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


def read_raw(spark: SparkSession, folder: str, table: str, fmt: str = "parquet") -> DataFrame:
    """The table as stored, before header normalisation."""
    path = f"{folder.rstrip('/')}/{table}.{fmt}"
    if fmt == "csv":
        return scan_csv(spark, path, multiline_quoted=True)
    return spark.read.format(fmt).load(path)


def read_table(spark: SparkSession, folder: str, table: str, fmt: str = "parquet") -> DataFrame:
    """The table with normalised headers."""
    return normalize_headers(read_raw(spark, folder, table, fmt), table)


def load_catalog(
    spark: SparkSession, folder: str, tables: Iterable[str], fmt: str = "parquet"
) -> dict[str, DataFrame]:
    """Lazy scans of every named table, headers normalised."""
    return {t: read_table(spark, folder, t, fmt) for t in tables}


def catalog_stats(catalog: dict[str, DataFrame]) -> DataFrame:
    """One row per table: its normalised column names and row count.

    Each count is one aggregation over its own scan; the union runs them
    together as a single job.
    """
    parts = []
    for table, df in catalog.items():
        names = F.array(*[F.lit(c) for c in df.columns]) if df.columns else F.array().cast("array<string>")
        parts.append(
            df.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(table).alias("table"), names.alias("columns"), F.col("rows")
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
