"""Prepare a documents table for training: reject, deduplicate, decontaminate, redact and pack.

Every stage takes (session, documents, folder of tables) and works on all that the
stage before it kept. All but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kgloom.llm import contamination, packing, quality, secrets, similar
from kgloom.llm.jobs import learned_insults
from kgloom.llm.spans import replace_spans
from kgloom.session import run_dir


def _held(docs: DataFrame) -> DataFrame:
    """The id, the text and all columns in one struct, so that no column is mistaken for a result."""
    return docs.select("doc_id", "text", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the current quality policy."""
    judged = quality.with_ledger(_held(docs), insults=learned_insults(spark, docs, sf_dir))
    return judged.where(quality.accepted(F.col("ledger"), "2")).select("doc.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: that with the smallest id, or one without an id if none has one.

    The rows are numbered and written first, so that repeated ids and missing ones are told apart.
    """
    path = run_dir(spark, "numbered-documents")
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")
    docs.select(F.monotonically_increasing_id().alias("number"), whole).write.parquet(path)
    numbered = spark.read.parquet(path)
    classes = similar.similar_documents(numbered.select("number", "doc.text"), doc_id="number")
    ids = numbered.select("number", F.col("doc.doc_id").alias("id"))
    first = F.min(F.struct(F.col("id").isNull().alias("missing"), "id", "number")).alias("first")
    members = classes.select(F.col("doc_id").alias("number"), "component_id").join(ids, "number")
    kept = members.groupBy("component_id").agg(first).select("first.number")
    return numbered.join(kept, "number", "left_semi").select("doc.*")


def drop_contaminated_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth is benchmark text."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = contamination.find_contamination(_held(docs), benchmark, keep=["doc"])
    dirty = contamination.is_contaminated(F.col("n_words"), contamination.hit_words(F.col("hits")))
    return found.where(~dirty).select("doc.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with each credential replaced by a placeholder and ``n_chars`` counted anew where one was."""
    found = secrets.find_secrets(_held(docs), keep=["doc"])
    clean = replace_spans(F.col("doc.text"), F.col("secrets"), "[SECRET]")
    doc = F.col("doc").withField("text", clean).withField("n_chars", F.length(clean).cast("bigint"))
    return found.select(F.when(F.size("secrets") > 0, doc).otherwise(F.col("doc")).alias("doc")).select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of 1024 tokens: one row for each piece of a document, with its ids."""
    return packing.pack_documents(docs, packing.default_tokenizer(), keep=["doc_id"])


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_contaminated_documents),
    ("secret scans", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table. Each stage's result is written under the checkpoint folder and read again."""
    folder = run_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/stage-{i}")
        docs = spark.read.parquet(f"{folder}/stage-{i}")
    return docs
