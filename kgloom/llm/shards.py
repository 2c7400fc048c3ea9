"""Deal documents to shards of near-equal bytes, keeping equal texts together.

Equal texts form groups that are never split. Each task balances one bucket of
groups by Karmarkar-Karp differencing, which gives a partial partition: one sum
for each shard. The partial partitions of all buckets are combined by the same
differencing, so what is left over in one bucket offsets what is left in others.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kgloom.llm.differencing import balance, difference
from kgloom.session import run_dir


def balanced_shards(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shards: int = 16, bucket_groups: int = 100_000
) -> DataFrame:
    """One row for each document: ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    ``size`` is the text's UTF-8 length plus one. A null text counts as an empty
    one. Slots number the rows of a shard from 0 without gaps. Repeated rows and
    rows without an id each get a slot of their own. If one group holds more
    than an equal share of all bytes, its shard is that much larger and the
    others are balanced.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "shards")

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    rows = kept(
        docs.select(
            F.col(doc_id).alias("doc_id"),
            (F.octet_length(whole) + 1).cast("bigint").alias("size"),
            F.crc32(whole).alias("text_crc32"),
            F.unhex(F.md5(whole)).alias("same"),
        ),
        "rows",
    )
    groups = rows.groupBy("same").agg(F.sum("size").alias("bytes"))
    buckets = math.ceil(groups.count() / bucket_groups) or 1

    def deal(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["bytes", "same"], ignore_index=True)
        return part.assign(part=balance(part["bytes"].to_numpy(), shards))

    dealt = groups.withColumn("bucket", F.pmod(F.xxhash64("same"), F.lit(buckets)))
    dealt = kept(
        dealt.groupBy("bucket").applyInPandas(deal, "same binary, bytes bigint, bucket bigint, part bigint"), "groups"
    )
    sums = np.zeros((buckets, shards), np.int64)
    for r in dealt.groupBy("bucket", "part").agg(F.sum("bytes").alias("bytes")).toLocalIterator():
        sums[r["bucket"], r["part"]] = r["bytes"]
    order = np.argsort(-sums, axis=1, kind="stable")
    ends = difference(np.take_along_axis(sums, order, axis=1))
    final = pd.DataFrame(
        {"bucket": np.repeat(np.arange(buckets), shards), "part": order.ravel(), "shard": ends.ravel().astype(np.int32)}
    )
    placed = dealt.join(spark.createDataFrame(final), ["bucket", "part"]).select("same", "shard")
    return _numbered(rows.join(placed, "same").drop("same"), rows.count())


def _numbered(rows: DataFrame, total: int, cell_rows: int = 100_000) -> DataFrame:
    """Number each shard's rows from 0: within cells of bounded size, after the rows of the cells before."""
    cells = math.ceil(total / cell_rows) or 1
    rows = rows.withColumn("cell", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(cells)))
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy("shard", "cell").agg(F.count(F.lit(1)).alias("n"))
    starts = counts.select("shard", "cell", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    own = F.row_number().over(Window.partitionBy("shard", "cell").orderBy("doc_id", "text_crc32"))
    return (
        rows.withColumn("own", own)
        .join(starts, ["shard", "cell"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("own") - 1).alias("slot"))
    )
