"""Pipeline from raw documents to training shards; every stage works on what the last kept.

Each stage takes (spark, docs, folder of tables) and returns a DataFrame, which is written as
Parquet and read again as the next stage's documents. All but the last return the columns of
the documents; the last adds each document's shard. Null and empty texts go in the first
stage. An empty table passes all stages and gives an empty result.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm import decontamination, language, mixing, near_duplicates, sharding
from hearth.session import output_dir

#: Bits that each byte takes, in its best language, in texts that are no language at all.
NOISE = 7.0
SHARDS = 24


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col("text").alias("whole_text"))
    found = language.identify(rows, language.train(docs), text="whole_text", keep=["row"])
    return found.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("bits_per_byte") < NOISE)).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    dropped = near_duplicates.near_duplicates(docs).where("NOT kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    leaks = decontamination.find_benchmark(docs, benchmark).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of their sources takes them."""
    return mixing.mix(docs)


def shard_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their shard."""
    return sharding.assign_shards(docs, SHARDS)


STAGES = [
    ("language", keep_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", shard_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; results between them go to the shared folder."""
    folder = output_dir(spark, "corpus", uuid.uuid4().hex)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
