"""Named corpus jobs of (session, folder of tables), each applying one operator to its whole table."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kgloom.llm import chat, contamination, lexical, nearest, packing, pages, quality, scoring, secrets, shards, similar, whitening
from kgloom.llm.vectors import in_steps, is_complete


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in each document: its words, those inside a passage, and the items they come from."""
    found = contamination.find_contamination(
        _table(spark, folder, "documents"), _table(spark, folder, "benchmark"), keep=["doc_id"]
    )
    counted = found.select(
        "doc_id",
        "n_words",
        contamination.hit_words(F.col("hits")).alias("n_hit"),
        contamination.hit_items(F.col("hits")).alias("items"),
    )
    return counted.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        contamination.is_contaminated(F.col("n_words"), F.col("n_hit")).alias("contaminated"),
    )


def similar_document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near copies of each document: five-word shingles, Jaccard similarity of 0.8 or more."""
    return similar.similar_documents(_table(spark, folder, "documents")).select(
        "doc_id", "n_shingles", "component_id", "n_links"
    )


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen shards of near-equal bytes that keep equal texts together."""
    return shards.balanced_shards(_table(spark, folder, "documents")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Training sequences of 1024 tokens: where each piece of each document lies, and its ids' checksum."""
    packed = packing.pack_documents(_table(spark, folder, "documents"), packing.default_tokenizer(), keep=["doc_id"])
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def learned_insults(spark: SparkSession, docs: DataFrame, folder: str) -> list[str]:
    """Beginnings of abusive words by the folder's labels; none if it has no labels."""
    try:
        labels = _table(spark, folder, "labels")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return quality.learn_insults(docs, labels)


def quality_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failed rules and verdict of the current quality policy for each document."""
    ledger = F.col("ledger")
    docs = _table(spark, folder, "documents")
    return quality.with_ledger(docs.select("doc_id", "text"), insults=learned_insults(spark, docs, folder)).select(
        "doc_id",
        *[ledger[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        (~quality.accepted(ledger, "base")).alias("base_failed"),
        quality.accepted(ledger, "2").alias("kept"),
        ledger["failures"].alias("failures"),
    )


def conversation_digests(events: DataFrame) -> DataFrame:
    """Format the conversations of an event log, read the result back and digest what it holds."""
    formatted = chat.format_conversations(chat.final_messages(events))
    read = formatted.select(
        "conv_id",
        chat.formatted_text(F.col("segments")).alias("formatted"),
        chat.learned_text(F.col("segments")).alias("learned"),
    ).withColumn("turns", chat.read_turns(F.col("formatted")))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in each document: counts of the fixed patterns, and all spans with those of learned formats."""
    found = secrets.find_secrets(_table(spark, folder, "documents"), keep=["doc_id"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint")

    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"] != "format")), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of each web page."""
    texts = pages.extract_pages(_table(spark, folder, "pages"), keep=["page_id", "url"])
    return texts.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("bigint").alias("n_chars"))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of each document, learned from four fifths of them, beside that by word frequencies."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 1
    scored = scoring.score_texts(
        _table(spark, folder, "documents").withColumn("held_out", held_out), ~F.col("held_out"), ["doc_id", "held_out"]
    )
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte"
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The eight main components of each embedding, uncorrelated and of equal variance."""
    vectors = _table(spark, folder, "embeddings").where(is_complete(F.col("embedding")))
    vectors = vectors.select("vec_id", in_steps(F.col("embedding"), 1024, shift=100_000).alias("steps"))
    model = whitening.fit_whitening(vectors, "steps")
    error = whitening.identity_error(vectors, "steps", model)
    rows = whitening.whiten(vectors, "steps", ["vec_id"], model)
    explained = F.array(*[F.lit(float(x)) for x in model.explained]).cast("array<double>")
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.rows).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item's words best."""
    return lexical.rank_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest rows to every fiftieth embedding by inner product, exactly."""
    vectors = _table(spark, folder, "embeddings").where(is_complete(F.col("embedding")))
    whole = vectors.select("vec_id", in_steps(F.col("embedding"), 256).alias("embedding"))
    return nearest.nearest(whole, F.col("vec_id") % 50 == 0)
