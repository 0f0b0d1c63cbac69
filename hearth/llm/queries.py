"""Named jobs over a folder that holds the tables documents, embeddings and benchmark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm import (
    decontamination,
    language,
    likelihood,
    mixing,
    near_duplicates as near,
    personal_data as personal,
    repeats,
    resampling,
    sharding,
    tokens,
    vectors,
)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from the four fifths that are not held out."""
    documents = _table(spark, root, "documents")
    held_out = language.fold("doc_id", 5) == 0
    model = language.train(documents.where(~held_out))
    found = language.identify(documents, model, keep=["doc_id"])
    return found.withColumn("held_out", held_out).select("doc_id", "held_out", "lang_pred", "score", "bits_per_byte")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document under the byte-level BPE tokenizer in $TOKENIZER_DIR."""
    return tokens.count_tokens(_table(spark, root, "documents"), tokens.read_tokenizer(), keep=["doc_id"])


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in 24 shards of nearly equal bytes."""
    layout = sharding.shard_layout(_table(spark, root, "documents"), 24)
    return layout.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix of its sources in shares 1, 2, 3 takes."""
    plan = mixing.mix_plan(_table(spark, root, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("times") * F.col("size")).alias("taken"), "source", "times")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages of 100 bytes that occur earlier."""
    kept = repeats.without_repeats(_table(spark, root, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to, and which one is kept."""
    return near.near_duplicates(_table(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item that a document holds, as it is or with other values."""
    return decontamination.find_benchmark(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def vector_links(spark: SparkSession, root: str) -> DataFrame:
    """Links of every embedding to those with a cosine of 0.9 or more, and its component."""
    return vectors.link_vectors(_table(spark, root, "embeddings"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document: counts by kind, and all spans."""
    found = personal.find_personal_data(_table(spark, root, "documents"), personal.train(), keep=["doc_id"])
    base = F.sha2(F.col("base_spans").cast("binary"), 256).alias("base_sha256")
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", base, "spans", "n_name", "n_secret")


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """log10 probability of every document, learned from six sevenths of them."""
    documents = _table(spark, root, "documents")
    held_out = language.fold("doc_id", 7) == 2
    scores = likelihood.score_texts(documents, documents.where(~held_out))
    return scores.withColumn("held_out", held_out).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's weight by its likeness to the benchmark, and the rank of the tenth drawn."""
    drawn = resampling.resample(_table(spark, root, "documents"), _table(spark, root, "benchmark"), keep=["doc_id"])
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
