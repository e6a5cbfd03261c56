"""Corpus jobs over a folder of tables: each runs one operator on a whole table, ``documents`` or ``embeddings``.

Each function takes a session and the folder and returns one row per document,
piece or vector.  Longer results of the operators (spans, texts, ids) appear as
digests, so that runs can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.llm import embedding_dedup, language_id, license_scan, line_dedup, packing, pseudo_likelihood, quality_ledger, secret_scan, simhash, source_mix, whitening


def documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The corpus: ``doc_id, text, lang, source, n_chars``."""
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The vectors: ``vec_id, embedding, label``."""
    return spark.read.parquet(f"{source_dir}/embeddings.parquet")


def tokenizer_file() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets per document: counts of the known forms, a digest of their spans, and all spans."""

    def listed(spans: F.Column) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> F.Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return secret_scan.scan_secrets(documents(spark, source_dir)).select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: three-word shingles, at most three differing bits."""
    return simhash.near_duplicate_groups(documents(spark, source_dir), shingle_words=3, max_bits=3).drop("version")


def repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many lines each document loses to documents that repeat them, and a digest of the rest."""
    return line_dedup.drop_repeated_lines(documents(spark, source_dir), min_chars=20, min_docs=3).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    )


def languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out from training."""
    docs = documents(spark, source_dir).withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    models = language_id.train_language_models(docs.where("NOT held_out").select("text", "lang"))
    return language_id.identify(docs, models, keep=("doc_id", "held_out")).select("doc_id", "held_out", "lang_pred", "score", "accepted", "entropy")


def fluency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pseudo-likelihood of every document under a network trained on the corpus."""
    return pseudo_likelihood.score_documents(documents(spark, source_dir))


def quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measurements, failed rules and verdict of the current policy for every document."""
    return quality_ledger.quality_ledger(documents(spark, source_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality_ledger.passes("v1")).alias("base_failed"), quality_ledger.passes("v2").alias("kept"), "failed_rules",
    )


def source_mix_words(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of every document the weighted mix of sources takes."""
    return source_mix.mix_sources(documents(spark, source_dir).select("doc_id", "text", "source")).select("doc_id", "size", "source_size", "target", "taken")


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where the tokens of every document lie in training sequences of 2,048 tokens."""
    packed = packing.pack_documents(documents(spark, source_dir), tokenizer_file(), capacity=2048)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """License phrases and notices of every document."""

    def labels(*lists: F.Column) -> F.Column:
        return F.array_join(F.array_sort(F.array_distinct(F.concat(*lists))), ",")

    places, phrases, notices = F.col("phrases")["word"], F.col("phrases")["label"], F.col("notices")
    return license_scan.scan_licenses(documents(spark, source_dir)).select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
        labels(phrases).alias("base_labels"), labels(phrases, notices["label"]).alias("labels"),
        F.when(F.size("phrases") > 0, F.lit(1.0)).otherwise(F.coalesce(F.array_max(notices["containment"]), F.lit(0.0))).alias("score"),
    )


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every vector on the four whitened directions of largest variance.

    ``deviation`` is null beyond the range of a long.
    """
    return whitening.whitened_embeddings(embeddings(spark, source_dir), components=4).withColumn("deviation", F.expr("try_cast(deviation AS long)"))


def near_duplicate_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links and groups of vectors with a cosine of 0.9 or more."""
    return embedding_dedup.near_duplicate_vectors(embeddings(spark, source_dir), threshold=0.9)
