"""Jobs of (spark, data folder) that apply the operators of this package to the stored tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewright.llm import (exact_dedup, language_id, near_dedup, ngram_scoring, quality_cnn, quality_outliers,
                              ranked_search, resharding, secret_scan, sequence_packing, source_mixing, toxicity)
from candlewright.llm.labelled import labelled_sample, remainder, scores_frame
from candlewright.sources.stored import output_path
from candlewright.sources.tables import table_path

LABELLED_PER_CLASS = 1500


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stupid-backoff score of every document under the trigram counts of all others."""
    return ngram_scoring.score_documents(documents(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document by the byte-level network, fitted on labelled documents outside the held-out fold."""
    docs, held_out = documents(spark, data_dir), remainder(4) == 2
    labels = spark.read.parquet(table_path(data_dir, "labels")).where(~held_out)
    sample = labelled_sample(docs, labels, "quality", LABELLED_PER_CLASS)
    return scores_frame(docs, quality_cnn.fitted(sample), held_out)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document by subword embeddings, fitted on labelled documents outside the held-out fold."""
    docs, held_out = documents(spark, data_dir), remainder(3) == 1
    labels = spark.read.parquet(table_path(data_dir, "labels")).where(~held_out)
    sample = labelled_sample(docs, labels, "toxic", LABELLED_PER_CLASS)
    return scores_frame(docs, toxicity.fitted(sample), held_out)


def balanced_shards(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Move the documents, stored in shards by source, to 16 shards of near equal bytes.

    The shards that change are written to ``path``, which must be new.
    """
    path = path or f"{output_path(spark, 'shards', data_dir)}/{uuid.uuid4().hex}"
    old = F.pmod(F.crc32(F.coalesce(F.col("source").cast("string"), F.lit("")).cast("binary")), F.lit(16))
    return resharding.reshard_files(documents(spark, data_dir), old, 16, path).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "old_shard")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled documents outside the held-out fold."""
    docs, held_out = documents(spark, data_dir), remainder(5) == 0
    return language_id.identify_languages(docs, language_id.fit_languages(docs.where(~held_out)), held_out)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the tokens of all documents into sequences of 2048."""
    return sequence_packing.pack_documents(documents(spark, data_dir))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with equal texts and the one of each that stays."""
    return exact_dedup.exact_duplicates(documents(spark, data_dir))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document, fixed rules and robust outlier rejection by language and source."""
    return quality_outliers.quality_verdicts(documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of the sources by target weights takes from every document."""
    return source_mixing.mix_sources(documents(spark, data_dir))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles are at least 80% alike."""
    return near_dedup.near_duplicates(documents(spark, data_dir), words=4)


def secrets_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of secrets in every document."""
    return secret_scan.secret_report(documents(spark, data_dir))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that best match the words of each benchmark item."""
    return ranked_search.rank_documents(documents(spark, data_dir),
                                        spark.read.parquet(table_path(data_dir, "benchmark")))
