"""The corpus operators over a folder of tables (``<table>.parquet`` each)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignlens.llm.byte_pairs import decode_documents, encode_documents
from campaignlens.llm.clustering import cluster_vectors
from campaignlens.llm.jaccard_join import jaccard_groups
from campaignlens.llm.language_id import fit_languages, identify_language
from campaignlens.llm.lm_scoring import score_documents
from campaignlens.llm.mixing import document_rates, fit_domains, fit_rates
from campaignlens.llm.nearest import nearest_vectors
from campaignlens.llm.packing import pack_by_powers
from campaignlens.llm.quality_classifier import KEEP_FROM, fit_quality, score_quality
from campaignlens.llm.quality_rules import adaptive_rules
from campaignlens.llm.sharding import read_assignment, write_shards
from campaignlens.llm.tables import held_out
from campaignlens.session import checkpoint_root, new_run_id


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts of every document and whether adaptive rules keep it."""
    return adaptive_rules(_read(spark, folder, "documents"))


def language_identification(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    docs = _read(spark, folder, "documents")
    filters = fit_languages(docs.filter(~held_out("doc_id", 5, 0)))
    found = identify_language(docs, filters)
    return found.select("doc_id", held_out("doc_id", 5, 0).alias("held_out"), "lang_pred",
                        "score", "coverage")


def quality_classification(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score of every document, learned from four fifths of the labels."""
    docs = _read(spark, folder, "documents")
    labels = _read(spark, folder, "labels").filter(~held_out("doc_id", 5, 0))
    forest = fit_quality(docs, labels)
    scored = score_quality(docs, forest)
    return scored.select("doc_id", held_out("doc_id", 5, 0).alias("held_out"), "score",
                         (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"))


def ngram_jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of 3-word n-grams are at least 90 % alike."""
    return jaccard_groups(_read(spark, folder, "documents"), size=3, percent=90)


def power_of_two_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Every document cut into unpadded sequences of power-of-two length."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = pack_by_powers(_read(spark, folder, "documents"), vocabulary)
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document, learned from six sevenths of them."""
    docs = _read(spark, folder, "documents")
    return score_documents(docs.withColumn("held_out", held_out("doc_id", 7, 2)))


def extendible_sharding(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents as shards of at most 32 MiB of text to the shared checkpoint
    folder; return the shard and file of every document, read back from there."""
    path = f"{checkpoint_root(spark)}/shards/{new_run_id()}"
    write_shards(_read(spark, folder, "documents"), path)
    return read_assignment(spark, path)


def source_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """How often to see each document so that languages reach tempered weights, and the
    share of tokens by which the corpus still misses them."""
    docs = _read(spark, folder, "documents")
    rates = fit_rates(docs, fit_domains(docs, "lang"))
    return document_rates(docs, rates).withColumn("target_gap", F.lit(rates.gap))


def adaptive_nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth one, by id."""
    vectors = _read(spark, folder, "embeddings")
    return nearest_vectors(vectors, vectors.filter("vec_id % 100 = 0"))


def byte_pair_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of the token ids of every document, and of the bytes they decode to."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoded = encode_documents(_read(spark, folder, "documents"), vocabulary)
    return decode_documents(encoded, vocabulary).select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"))


def centroid_clustering(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest of 8 centroids of every vector after 10 rounds of k-means."""
    return cluster_vectors(_read(spark, folder, "embeddings"))
