"""From raw documents to shards ready for training: each stage applies one operator of ``dcpulse.llm``.

A stage takes a session, the documents that the stage before it kept and the
data folder, and returns a DataFrame. ``run`` writes each stage's result to the
shared checkpoint folder and reads it again, so a lost executor costs one stage
at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dcpulse.llm import decontamination, language, mixing, sharding, simhash
from dcpulse.llm.folds import held_out
from dcpulse.sources.tables import read_input, work_root


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language is recognised with enough confidence."""
    model = language.train(docs.where(~held_out()))
    return language.identify(docs, model).where("accepted").select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose fingerprints differ in three bits or fewer."""
    return simhash.without_near_duplicates(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that they share with the benchmark; ``n_chars`` follows the text."""
    clean = decontamination.remove_passages(docs, read_input(spark, data_dir, "benchmark"))
    return clean.withColumn("n_chars", F.coalesce(F.length("text"), "n_chars").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    return mixing.mixed_documents(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with their size, shard and place in it."""
    return sharding.place(sharding.measured(docs))


STAGES = [
    ("language ID", keep_known_languages),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("benchmark decontamination", remove_benchmark_passages),
    ("source mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take the documents of a data folder through all stages."""
    root, docs = work_root(spark, "corpus"), read_input(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
