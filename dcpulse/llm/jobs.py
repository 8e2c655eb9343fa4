"""Corpus operations applied to the tables of a data folder.

Each function takes a session and the folder that holds ``documents.parquet``
and its companions, reads whole tables, and returns one row per row of the
table it judges.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dcpulse.llm import alignment, decontamination, embeddings, language, manifest, mixing, quality, secrets, sharding, simhash, tokens, toxicity, urls
from dcpulse.llm.folds import fold, held_out
from dcpulse.sources.tables import read_input


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place every document in one of 40 shards of nearly equal bytes, with its place in the shard."""
    placed = sharding.place(sharding.measured(read_input(spark, data_dir, "documents")))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in passages of ten words that benchmark items hold too."""
    found = decontamination.find_passages(read_input(spark, data_dir, "documents"), read_input(spark, data_dir, "benchmark"))
    return decontamination.digest(found)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of each document and the group of documents whose fingerprints nearly agree."""
    return simhash.near_duplicates(read_input(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; the held-out fold tells how far to trust it."""
    docs = read_input(spark, data_dir, "documents")
    model = language.train(docs.where(~held_out()))
    return language.identify(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "accepted")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance that each document is toxic.

    The language models learn from three folds of the labelled documents, a
    fourth turns their ratios into probabilities, and the fifth is held out.
    """
    docs, labels = read_input(spark, data_dir, "documents"), read_input(spark, data_dir, "labels")
    model = toxicity.train(docs.where(fold() > 1), labels)
    ratios = toxicity.toxic_ratio(docs, model)
    curve = toxicity.calibrate(ratios.where(fold() == 1).join(labels.select("doc_id", "toxic"), "doc_id"))
    scored = toxicity.with_score(ratios, *curve)
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of sources weighing 5, 2, 1, 5, ... takes from every document."""
    return mixing.mix(read_input(spark, data_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document, plain and under layers of encoding."""
    return secrets.digest(secrets.find_secrets(read_input(spark, data_dir, "documents")))


def document_tokens(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Words and word pieces of every document, for the rank file at ``vocabulary``.

    Without a path, the file ``byte_bpe_50k.tiktoken`` in the folder that the
    environment variable TOKENIZER_DIR names is used.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return tokens.count_tokens(read_input(spark, data_dir, "documents"), tokens.read_vocabulary(spark, path))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to read each web page, by rules for its address or else by the list of unwanted hosts."""
    pages = urls.with_host_and_path(read_input(spark, data_dir, "pages").select("page_id", "url"))
    return urls.judge(pages, urls.hosts_named(pages)).select("page_id", "host", "path", "rule", "verdict", "listed")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of near copies of each embedding with the same label, and the group they form."""
    return embeddings.near_duplicate_vectors(read_input(spark, data_dir, "embeddings"))


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digest and proof of every document in a hash tree over all sources, and whether it would notice lost line breaks.

    To show what the proof catches, every other document (by its identifier's
    checksum) is checked with the line breaks taken out of its text: ``verified`` is
    false where that changed anything.
    """
    fields = ("doc_id", "source", "lang", "n_chars", "text")
    altered = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    docs = read_input(spark, data_dir, "documents").select(
        "doc_id", "source", manifest.record_digest(*fields).alias("digest"), manifest.record_digest(*fields[:-1], altered).alias("altered")
    )
    proved = manifest.with_witnesses(docs).withColumn("folded_root", manifest.folded(F.col("altered"), F.col("witness")))
    return proved.select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", "root", F.sha2(manifest.siblings(F.col("witness")), 256).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def matched_tokens(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers match in every document, and how usual these matches are in all documents.

    ``tokenizers`` is the folder of ``byte_bpe_50k.json`` and ``piece_bpe_32k.model``, by
    default the one that the environment variable TOKENIZER_DIR names.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    a, b = (alignment.read_file(spark, os.path.join(folder, name)) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    found = alignment.align_documents(read_input(spark, data_dir, "documents").select("doc_id", "text"), a, b, hashed=True)
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance that each document is good; a quarter of the documents, by the identifier's checksum, is held out of training."""
    docs, held_out = read_input(spark, data_dir, "documents"), F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    held_out = F.coalesce(held_out, F.lit(False))
    model = quality.train(docs.where(~held_out), read_input(spark, data_dir, "labels"), quality.word_vectors(docs))
    scored = quality.with_quality(docs.select("doc_id", "text"), model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), F.col("quality_score").alias("score"), (F.col("quality_score") >= 0.7).cast("int").alias("predicted"))
