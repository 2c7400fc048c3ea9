"""Headered text exports read as all-string tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# A null text no cell holds, so only an absent value reads as null and "" stays empty.
NO_NULL_TEXT = "\u0000"


def scan_csv(spark: SparkSession, path: str, multiline_quoted: bool = False, sep: str = ",") -> DataFrame:
    """Read a headered CSV with every column a nullable string (no type inference).

    With ``multiline_quoted`` quoted values may hold newlines, a doubled
    quote stands for one quote and a quoted empty value (``""``) reads as the
    empty string while an absent one reads as null; such files cannot be
    split, so each file is read by one task. Without it the default parser
    runs, which is splittable but breaks a value holding a newline into extra
    records.
    """
    reader = spark.read.option("header", True).option("inferSchema", False).option("sep", sep)
    if multiline_quoted:
        reader = (
            reader.option("multiLine", True)
            .option("quote", '"')
            .option("escape", '"')
            .option("nullValue", NO_NULL_TEXT)
        )
    return reader.csv(path)
