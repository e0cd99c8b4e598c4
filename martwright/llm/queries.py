"""Queries that run each operator with its standard settings on the tables in a data directory.

The directory contains `documents` (doc_id, text, lang), `labels` (doc_id, quality, toxic) for a
subset of the documents, and `embeddings` (vec_id, embedding).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm import sharding
from martwright.llm.cross_entropy import cross_entropy_difference
from martwright.llm.dedup.near_duplicates import find_duplicate_groups
from martwright.llm.dedup.signatures import SignatureScheme
from martwright.llm.fitted import (
    held_out,
    train_language_identifier,
    train_language_mixture,
    train_quality_ranker,
)
from martwright.llm.quality.ranking import strength_threshold
from martwright.llm.search.bit_sliced import build_bit_sliced_index
from martwright.llm.search.projected import build_projected_index
from martwright.llm.support.tables import join_lookup
from martwright.llm.tokens import files as token_files
from martwright.llm.tokens.bpe import round_trip
from martwright.llm.tokens.vocabulary import Vocabulary
from martwright.sources.export import read_table
from martwright.storage.scratch import ScratchDir, materialize

# Minimum score for classifying a document as high quality. It is below 0.5 because dropping a good
# document costs more than keeping a poor one.
QUALITY_SCORE_THRESHOLD = 0.3
END_OF_DOCUMENT = 2


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to shards, then read back each document's size and shard assignment."""
    output_dir = ScratchDir(spark).path("shards")
    sharding.write_shards(read_table(spark, data_dir, "documents"), output_dir)
    return sharding.read_shards(spark, output_dir).selectExpr(
        "doc_id",
        "zeroifnull(octet_length(text)) AS n_bytes",
        "shard",
        "depth",
        "shard_bytes",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality probability and whether it meets the quantile threshold."""
    docs = read_table(spark, data_dir, "documents")
    scored_df = train_quality_ranker(docs, data_dir).score(docs)
    scored_df = materialize(scored_df.select("doc_id", "score", "strength"))
    predicted = (
        (F.col("score") >= QUALITY_SCORE_THRESHOLD).cast("int").alias("predicted")
    )
    meets_threshold = (F.col("strength") >= strength_threshold(scored_df)).alias("kept")
    return scored_df.select(
        "doc_id", held_out(), "score", predicted, "strength", meets_threshold
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return round_trip(docs, Vocabulary.load()).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def target_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cross-entropy difference against those labelled good and not toxic."""
    labels = read_table(spark, data_dir, "labels").filter(
        "quality = 1 AND NOT toxic <=> 1"
    )
    target_df = materialize(
        labels.select("doc_id", F.lit(True).alias("in_target")).distinct()
    )
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return cross_entropy_difference(
        join_lookup(docs, F.col("doc_id"), target_df, "doc_id")
    )


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's domain posteriors, sampling rate and copy count in the mixture."""
    docs = read_table(spark, data_dir, "documents")
    rates_df = train_language_mixture(docs).with_rates(docs)
    return rates_df.select("doc_id", "n_tokens", "posteriors", "rate", "copies")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign near-duplicate groups using four-word shingles and a similarity threshold of 0.8."""
    return find_duplicate_groups(
        read_table(spark, data_dir, "documents"), SignatureScheme(shingle_words=4)
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate top 20 neighbours by inner product for every 20th embedding."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return build_projected_index(embeddings).search(
        embeddings.filter("vec_id % 20 = 0"), k=20
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language, confidence score and ambiguity flag."""
    docs = read_table(spark, data_dir, "documents")
    predictions_df = train_language_identifier(docs).identify(docs)
    return predictions_df.select(
        "doc_id", held_out(), "lang_pred", "score", "ambiguous"
    )


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files, then read back each document's offset, token count and checksum."""
    output_dir = ScratchDir(spark).path("tokens")
    token_files.write_token_files(
        read_table(spark, data_dir, "documents"), output_dir, END_OF_DOCUMENT
    )
    return token_files.read_documents(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 neighbours by quantised inner product for every 50th embedding."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return build_bit_sliced_index(embeddings).search(
        embeddings.filter("vec_id % 50 = 0"), k=5
    )
