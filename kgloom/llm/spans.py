"""Column expressions over spans: arrays of structs with the code points ``start`` and ``end`` (exclusive)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def replace_spans(text: Column, spans: Column, by: str = "") -> Column:
    """The text with each stretch covered by spans replaced; overlapping spans count as one stretch."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].cast("int").alias("start"), s["end"].cast("int").alias("end"))))
    begin = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))

    def step(done: Column, s: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, F.greatest(s["start"] - done["at"], F.lit(0)))
        joined = (s["start"] < done["at"]) & (done["at"] > 0)
        new = F.concat(done["text"], gap, F.when(joined, "").otherwise(by))
        return F.struct(new.alias("text"), F.greatest(done["at"], s["end"]).alias("at"))

    changed = F.aggregate(
        ordered, begin, step, lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text)))
    )
    return F.when(F.size(spans) > 0, changed).otherwise(text)
