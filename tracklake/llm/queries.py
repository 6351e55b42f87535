"""Jobs of (spark, base folder) over the corpus tables ``documents``, ``labels`` and ``benchmark``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracklake.llm import (
    decontamination,
    hilbert_sharding,
    language_id,
    ngram_join,
    personal_data,
    quality_rules,
    repeated_text,
    sentencepiece_codec,
    source_mix,
    toxicity,
)


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def piece_model() -> str:
    """The SentencePiece model of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality measurements, failed rules and the verdict for every document."""
    return quality_rules.quality_verdicts(table(spark, base, "documents"))


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """Eight shards of equally many documents, cut from Hilbert order of their metadata."""
    placed = hilbert_sharding.shard_by_curve(table(spark, base, "documents"), shards=8)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "curve_index",
    )


def _fold(folds: int):
    """The document's fold, by its id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = table(spark, base, "documents")
    held_out = F.coalesce(_fold(4) == 2, F.lit(False))
    profiles = language_id.language_profiles(docs.where(~held_out))
    found = language_id.identify_languages(docs, profiles)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """A toxicity score for every document, learned from four fifths of the labelled ones."""
    docs, labels = table(spark, base, "documents"), table(spark, base, "labels")
    held_out = F.coalesce(_fold(5) == 0, F.lit(False))
    model = toxicity.fit(docs, labels.where(~held_out))
    found = toxicity.score_toxicity(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_pieces(spark: SparkSession, base: str) -> DataFrame:
    """Every document as SentencePiece ids, with a check that they decode to its text."""
    return sentencepiece_codec.encode_texts(table(spark, base, "documents"), piece_model())


def benchmark_passages(spark: SparkSession, base: str) -> DataFrame:
    """Documents that hold passages of benchmark items, with where and which."""
    return decontamination.find_passages(table(spark, base, "documents"), table(spark, base, "benchmark"))


def document_personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Personal data in every document: pattern spans by kind, and all spans."""
    return personal_data.digest(personal_data.find_personal_data(table(spark, base, "documents")))


def document_near_copies(spark: SparkSession, base: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return ngram_join.similar_groups(table(spark, base, "documents"))


def document_repeats(spark: SparkSession, base: str) -> DataFrame:
    """What remains of every document once strings that occur earlier are removed."""
    return repeated_text.digest(repeated_text.remove_repeats(table(spark, base, "documents")))


def document_mix(spark: SparkSession, base: str) -> DataFrame:
    """How much of every document a mix of one and a half times the corpus takes.

    Sources weigh 3, 1, 2 and again 3, 1, 2 in the order of their names, null last.
    """
    docs = table(spark, base, "documents")
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = docs.select("source").distinct().select("source", F.get(F.array(*map(F.lit, (3, 1, 2))), turn % 3).alias("weight"))
    queued = source_mix.queued_documents(docs, weights, budget=1.5, passes=2)
    return source_mix.words_taken(queued, source_mix.mix_sources(queued, passes=2))
