"""Convert raw documents into token IDs for a filtered, deduplicated and balanced training mix.

    python corpus_pipeline.py <folder with documents and labels> <new output folder>

Each stage takes the session, the previous stage's output and the data directory. All stages except
the last preserve their input columns, regardless of name, and empty input produces empty output.
Each result is checkpointed as Parquet in the shared checkpoint directory, so losing an executor
never triggers recomputation of an earlier stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.dedup.near_duplicates import drop_near_duplicates
from martwright.llm.fitted import (
    train_language_identifier,
    train_language_mixture,
    train_quality_ranker,
)
from martwright.llm.support.tasks import sanitized_text
from martwright.llm.tokens.bpe import round_trip
from martwright.llm.tokens.vocabulary import Vocabulary
from martwright.session import start_session
from martwright.sources.export import read_table
from martwright.storage.scratch import ScratchDir, materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the lowest-ranked documents, based on the ranker's expected low-quality count.

    Null text is scored as an empty string and ties at the threshold are kept, so nothing is
    dropped unless the labels include both classes.
    """
    return train_quality_ranker(docs, sf_dir).keep_best(docs)


def keep_clear_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or whose language is ambiguous.

    The identifier is trained on documents with `lang` set; if there are none, all rows are dropped.
    """
    return train_language_identifier(docs).keep_identified(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop duplicate rows and near-duplicates (80% 5-word shingle similarity); keep the first."""
    return drop_near_duplicates(docs)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Downsample common languages and upsample rare ones. Documents with no words are dropped."""
    return train_language_mixture(docs).sample(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning `doc_id`, `n_tokens`, `token_ids` and a round-trip flag."""
    encoded_df = round_trip(docs.select("doc_id", sanitized_text()), Vocabulary.load())
    is_lossless = (F.col("decoded_text") == F.col("text")).alias("round_trips")
    return encoded_df.select("doc_id", "n_tokens", "token_ids", is_lossless)


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_clear_language),
    ("near_duplicates", keep_one_of_each_group),
    ("mixing", mix_to_target_weights),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`. Only the final checkpoint is kept."""
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    with ScratchDir(spark) as scratch:
        for _, stage in intermediate_stages:
            docs = scratch.materialize(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the token ids")
    arguments = parser.parse_args()
    run(start_session(), arguments.data_dir).write.parquet(arguments.output)
