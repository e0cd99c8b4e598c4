"""Train the models used by the queries and the pipeline on their input documents.

20% of the documents are held out from classifier training, so they can be used to evaluate
performance on unseen text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.language.identifier import (
    LanguageIdentifier,
    fit_language_identifier,
)
from martwright.llm.mixing.domains import fit_domain_classifier
from martwright.llm.mixing.rates import Mixture, fit_mixture
from martwright.llm.quality.ranking import Ranker, fit_to_labels
from martwright.sources.export import read_table


def held_out() -> Column:
    """Check whether `doc_id` is in the 20% holdout set. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0).alias("held_out")


def train_quality_ranker(docs: DataFrame, data_dir: str) -> Ranker:
    """Train a ranker on `docs` using the quality labels in `data_dir`."""
    return fit_to_labels(
        docs, read_table(docs.sparkSession, data_dir, "labels").filter(~held_out())
    )


def train_language_identifier(docs: DataFrame) -> LanguageIdentifier:
    """Train a language identifier on `docs` using `lang` as the label."""
    return fit_language_identifier(docs.filter(~held_out()))


def train_language_mixture(docs: DataFrame) -> Mixture:
    """Fit rates that preserve total tokens and weight languages by the square root of their size."""
    return fit_mixture(docs, fit_domain_classifier(docs.filter(~held_out()), "lang"))
