"""Preparation of a document corpus for training, in five stages.

Each stage takes the documents its predecessor kept and returns those that
stay, with the columns of ``documents``; the last returns packed sequences.
``run`` applies all stages, writing each result to the shared scratch folder
and reading it back, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.llm import line_dedup, packing, quality_ledger, simhash, source_mix
from tillwright.llm.queries import documents, tokenizer_file
from tillwright.sources.sinks import shared_scratch


def packed_columns(docs: DataFrame) -> DataFrame:
    """``doc_id, text, source`` and, in one column ``rest``, every column but the text.

    Columns that happen to be named like an operator's own are safe there.
    """
    rest = [F.col(f"`{name}`") for name in docs.columns if name != "text"]
    return docs.select("doc_id", "text", "source", F.struct(*rest).alias("rest"))


def unpacked_columns(changed: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns again, with the changed text and its length."""
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return changed.select(*[(new[name] if name in new else F.col("rest")[name]).alias(name) for name in columns])


def reject_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass every quality rule."""
    whole = docs.select("text", F.struct("*").alias("doc"))
    return quality_ledger.quality_ledger(whole, keep=("doc",)).where(quality_ledger.passes()).select("doc.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that others repeat, with their new lengths."""
    return unpacked_columns(line_dedup.drop_repeated_lines(packed_columns(docs), keep=("rest",)), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the weighted mix of sources takes them."""
    return unpacked_columns(source_mix.repeat_taken(source_mix.mix_sources(packed_columns(docs))), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of 2,048 tokens, piece by piece."""
    return packing.pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality rules", reject_low_quality),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the packed sequences."""
    result = documents(spark, sf_dir)
    folder = shared_scratch(spark)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, result, sf_dir).write.parquet(path)
        result = spark.read.parquet(path)
    return result
