"""Language identification using error-correcting output codes.

Each language has a codeword, and one binary n-gram classifier predicts each bit. A text is assigned
the language of the nearest codeword, which tolerates a few bit errors. If another codeword is
almost as close, the text is flagged as ambiguous. Predictions depend only on the text.
"""

import math
from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.language import codes, ngrams
from martwright.llm.support.sampling import LabelledSample, sample_per_label
from martwright.llm.support.tables import uniform_draw
from martwright.llm.support.tasks import sanitized_text, with_text_columns

UNDETERMINED = "und"
PASSAGES_PER_LANGUAGE = 8_000
# Number of passages sampled per text when a language has enough texts.
PASSAGES_PER_TEXT = 4
# Minimum and maximum passage length. Short passages train the model to classify short texts.
PASSAGE_CHARACTERS = (12, 160)
# A prediction is ambiguous unless the ratio of the top two probabilities exceeds this value.
MIN_CONFIDENT_ODDS = 1.5

_LETTER_PATTERN = r"\p{L}"


@dataclass(frozen=True)
class LanguageIdentifier:
    """Classifier with a `code` and `reliability` row per language and a `weights` column per bit."""

    languages: list[str]
    code: np.ndarray
    reliability: np.ndarray
    weights: np.ndarray

    def identify(
        self, docs: DataFrame, min_odds: float = MIN_CONFIDENT_ODDS
    ) -> DataFrame:
        """Add or replace the `lang_pred`, `score` (0 to 1) and `ambiguous` columns.

        Each row is classified on its full text. Null texts and texts without letters are labelled
        `und`, scored 0 and flagged as ambiguous, as are all texts if the model has no languages.
        Ties are broken alphabetically. Duplicate rows and null ids are preserved, and empty input
        yields empty output.
        """
        # Safe to broadcast: the model size is bounded by the bucket count and the label limit.
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        return with_text_columns(
            docs,
            lambda texts: broadcast_model.value.predict(texts, min_odds),
            "lang_pred string, score double, ambiguous boolean",
        )

    def keep_identified(
        self,
        docs: DataFrame,
        languages: Collection[str] | None = None,
        min_odds: float = MIN_CONFIDENT_ODDS,
    ) -> DataFrame:
        """Return the rows, unchanged, that are unambiguously in one of `languages` (default: any)."""
        predictions = self.identify(
            docs.select("text", F.struct("*").alias("row")), min_odds
        )
        is_selected = F.col("lang_pred").isin(
            *(self.languages if languages is None else languages)
        )
        return predictions.filter(is_selected & ~F.col("ambiguous")).select("row.*")

    def predict(
        self, texts: pa.Array, min_odds: float = MIN_CONFIDENT_ODDS
    ) -> dict[str, np.ndarray]:
        """Compute the output columns of `identify` for in-memory texts."""
        # Two extra zero columns represent `und` and the runner-up for a single-language model.
        probs = np.zeros((len(texts), 2 + len(self.languages)))
        if self.languages:
            margins = ngrams.compute_margins(
                self.weights, ngrams.normalize_texts(texts)
            )
            probs[:, 2:] = codes.decode_class_probabilities(
                self.code, self.reliability, margins
            )
        probs *= pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
            zero_copy_only=False
        )[:, None]
        second_prob, top_prob = np.sort(probs, axis=1)[:, -2:].T
        return {
            "lang_pred": np.array([UNDETERMINED] * 2 + self.languages)[
                probs.argmax(axis=1)
            ],
            "score": top_prob,
            "ambiguous": top_prob <= min_odds * second_prob,
        }


def fit_language_identifier(
    train_df: DataFrame,
    label_col: str = "lang",
    passages_per_language: int = PASSAGES_PER_LANGUAGE,
) -> LanguageIdentifier:
    """Fit an identifier on `passages_per_language` short passages for each value of `label_col`.

    Rows with a null label or no letters in their text are ignored.
    """
    valid_df = train_df.select(sanitized_text(), label_col).filter(
        F.col("text").rlike(_LETTER_PATTERN)
    )
    n_texts = math.ceil(passages_per_language / PASSAGES_PER_TEXT)
    sample = sample_per_label(valid_df, label_col, n_texts)
    passages = _sample_passages(sample, passages_per_language).toArrow()
    texts = ngrams.normalize_texts(passages["passage"])
    labels = passages["label"].to_numpy()
    codewords = codes.build_codewords(len(sample.labels))
    weights = ngrams.fit_classifiers(texts, codewords[labels])
    reliability = codes.compute_bit_reliability(
        codewords, ngrams.compute_margins(weights, texts), labels
    )
    return LanguageIdentifier(sample.labels, codewords, reliability, weights)


def _sample_passages(sample: LabelledSample, passages_per_language: int) -> DataFrame:
    """Sample passages with random lengths and offsets, and return them in random order."""
    per_text = F.lit(
        [math.ceil(passages_per_language / size) for size in sample.sizes]
    ).cast("array<int>")
    min_len, max_len = PASSAGE_CHARACTERS
    texts = sample.rows.select(
        "*", F.xxhash64("text").alias("seed"), F.length("text").alias("n")
    )
    exploded_df = texts.withColumn(
        "turn", F.explode(F.sequence(F.lit(1), per_text[F.col("label")]))
    )
    length = min_len * F.pow(
        max_len / min_len, uniform_draw("seed", "turn", F.lit("length"))
    )
    start = 1 + F.greatest(F.col("n") - length, F.lit(0)) * uniform_draw("seed", "turn")
    raw_passage = F.substring("text", start.cast("int"), length.cast("int"))
    # Trim partial words at both ends, unless the passage has too little whitespace to do so.
    trimmed_passage = F.regexp_replace(
        raw_passage, r"(?s)^\S*\s(.*\p{L}.*)\s\S*$", "$1"
    )
    sort_key = F.xxhash64("turn", "seed").alias("draw")
    return (
        exploded_df.select(trimmed_passage.alias("passage"), "label", sort_key)
        .filter(F.col("passage").rlike(_LETTER_PATTERN))
        .orderBy("draw", "label")
        .limit(passages_per_language * len(sample.labels))
    )
