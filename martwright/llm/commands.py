"""Configurable CLI commands for corpus jobs. `documents` is the path to a Parquet table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from martwright.llm import sharding
from martwright.llm.dedup.near_duplicates import drop_near_duplicates
from martwright.llm.dedup.signatures import SignatureScheme
from martwright.llm.mixing.domains import fit_domain_classifier
from martwright.llm.mixing.rates import fit_mixture
from martwright.llm.tokens.files import write_token_files
from martwright.storage.files import escape_glob


def deduplicate(
    spark: SparkSession, documents: str, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep one document per near-duplicate group, with `percent` as the shingle similarity cutoff."""
    return drop_near_duplicates(
        _read_parquet(spark, documents), SignatureScheme(shingle_words, percent)
    )


def mix(
    spark: SparkSession,
    documents: str,
    domain: str,
    labelled: str | None = None,
    weights: Mapping[str, str] | None = None,
    token_budget: float | None = None,
    seed: int = 0,
) -> DataFrame:
    """Downsample and upsample documents so that each domain's token share matches `weights`.

    The domain classifier is trained on the `domain` column of the `labelled` table, which defaults
    to `documents`.
    """
    docs = _read_parquet(spark, documents)
    classifier = fit_domain_classifier(
        _read_parquet(spark, labelled or documents), domain
    )
    domain_weights = weights and {
        name: float(weight) for name, weight in weights.items()
    }
    return fit_mixture(
        docs, classifier, domain_weights, token_budget=token_budget
    ).sample(docs, seed)


def write_shards(
    spark: SparkSession,
    documents: str,
    folder: str,
    max_bytes: int = sharding.SHARD_BYTES,
) -> None:
    """Write the documents to a new folder, in shards of at most `max_bytes` of text."""
    sharding.write_shards(_read_parquet(spark, documents), folder, max_bytes)


def write_tokens(
    spark: SparkSession,
    documents: str,
    folder: str,
    end_id: int,
    tokenizer: str | None = None,
) -> None:
    """Write the documents' token IDs to a new folder, compressed and sorted by `doc_id`."""
    write_token_files(_read_parquet(spark, documents), folder, end_id, tokenizer)


def _read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(escape_glob(path))
