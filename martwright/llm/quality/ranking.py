"""Bradley-Terry document ranking and quantile-based quality filtering.

A document's strength is a weighted sum of its features, and the log-odds that it is preferred to
another are the difference of their strengths. The weights are therefore fitted by logistic
regression on the feature differences of preference pairs. Scores depend only on the text.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.quality.features import extract_text_features
from martwright.llm.support.arrays import padded_matrix
from martwright.llm.support.tables import uniform_draw
from martwright.llm.support.tasks import with_text_columns
from martwright.operators.windows import compute_exact_quantiles
from martwright.storage.scratch import ScratchDir

# Maximum number of labelled documents or preference pairs used to fit a ranker.
SAMPLE_SIZE = 20_000
# Number of pairs generated per labelled document in the majority class.
PAIRS_PER_DOCUMENT = 4
L2_PENALTY = 1e-4
NEWTON_STEPS = 50

_N_FEATURES = extract_text_features(pa.array([""])).shape[1]


@dataclass(frozen=True)
class Ranker:
    """Feature weights, plus a linear calibration from strength to log-odds of quality."""

    weights: np.ndarray
    slope: float = 1.0
    intercept: float = 0.0

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace the `strength` and `score` columns, with `score` between 0 and 1.

        Texts are scored without truncation, and null text is treated as empty. Identical texts get
        equal scores. Duplicate rows and null ids are preserved, and empty input gives empty output.
        """

        def score_batch(texts: pa.Array) -> dict:
            strength = (extract_text_features(texts) * self.weights).sum(axis=1)
            return {
                "strength": strength,
                "score": _sigmoid(self.slope * strength + self.intercept),
            }

        return with_text_columns(docs, score_batch, "strength double, score double")

    def keep_best(self, docs: DataFrame, quantile: float | None = None) -> DataFrame:
        """Return the original rows with a strength at or above the global `strength_threshold`."""
        with ScratchDir(docs.sparkSession) as scratch:
            scores_df = scratch.materialize(
                self.score(docs).select("strength", "score")
            )
            threshold = strength_threshold(scores_df, quantile)
        scored_rows_df = self.score(docs.select("text", F.struct("*").alias("row")))
        return scored_rows_df.filter(F.col("strength") >= threshold).select("row.*")


def strength_threshold(scored_df: DataFrame, quantile: float | None = None) -> float:
    """Return the exact `quantile` of `strength`, for use as an inclusive lower bound.

    The quantile defaults to the expected fraction of low-quality documents (1 - mean score), so
    almost nothing is dropped from a clean corpus. Returns 0 for empty input.
    """
    if quantile is None:
        quantile = 1 - (scored_df.agg(F.avg("score")).first()[0] or 0.0)
    quantile_row = compute_exact_quantiles(
        scored_df, [], "strength", {"threshold": quantile}
    ).first()
    return quantile_row["threshold"] or 0.0


def fit_to_preferences(
    docs: DataFrame, pairs: DataFrame, sample_size: int = SAMPLE_SIZE
) -> Ranker:
    """Fit a ranker on at most `sample_size` (`winner_id`, `loser_id`) preference pairs.

    Its score is the probability of being preferred to a document with the sample's mean strength.
    Pairs are deduplicated, and those with a null or unknown id are dropped. With no pairs, all
    scores are 0.5.
    """
    pair_ids_df = pairs.select(
        F.col("winner_id").cast("long"), F.col("loser_id").cast("long")
    ).dropna()
    sample_key = uniform_draw("winner_id", "loser_id")
    sample_df = _sample_with_limit(
        pair_ids_df,
        sample_key,
        F.lit(sample_size / (pair_ids_df.count() or 1)),
        sample_size,
    )
    ids, features = _collect_features(
        docs, sample_df.select(F.explode(F.array(*pair_ids_df.columns)))
    )
    sampled_pairs = np.column_stack(
        [column.to_numpy() for column in sample_df.toArrow().columns]
    )
    winners, losers = np.searchsorted(
        ids, sampled_pairs[np.isin(sampled_pairs, ids).all(axis=1)]
    ).T
    return _fit_pairwise_ranker(features, winners, losers)


def fit_to_labels(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    sample_size: int = SAMPLE_SIZE,
) -> Ranker:
    """Fit a ranker on pairs that prefer a document labelled 1 to one labelled 0.

    Uses a roughly class-balanced sample of at most `sample_size` documents. The score is the
    probability of label 1. Null labels and unknown ids are dropped, and a document with both labels
    counts in both classes. With fewer than two classes, all documents get the same score.
    """
    valid_labels_df = labels.select(
        F.col("doc_id").cast("long"), F.col(label_col).cast("int").alias("good")
    )
    valid_labels_df = valid_labels_df.filter("doc_id IS NOT NULL AND good IN (0, 1)")
    class_counts = valid_labels_df.selectExpr(
        "count_if(good = 0)", "count_if(good = 1)"
    ).first()
    fractions = [min(1.0, sample_size / 2 / (count or 1)) for count in class_counts]
    sample_df = _sample_with_limit(
        valid_labels_df,
        uniform_draw("doc_id"),
        F.lit(fractions)[F.col("good")],
        sample_size,
    )
    ids, features = _collect_features(docs, sample_df.select("doc_id"))
    sampled_ids, targets = (column.to_numpy() for column in sample_df.toArrow().columns)
    is_known = np.isin(sampled_ids, ids)
    features = features[np.searchsorted(ids, sampled_ids[is_known])]
    targets = targets[is_known]
    ranker = _fit_pairwise_ranker(
        features,
        *_build_preference_pairs(np.flatnonzero(targets), np.flatnonzero(1 - targets)),
    )
    return _calibrate_ranker(
        ranker, features @ ranker.weights, targets, 1 / np.array(fractions)[targets]
    )


def _sample_with_limit(
    df: DataFrame, sample_key: Column, fraction: Column, max_rows: int
) -> DataFrame:
    """Sample roughly `fraction` of the distinct rows, capped at `max_rows`."""
    return (
        df.filter(sample_key < fraction)
        .distinct()
        .orderBy(sample_key / fraction, *df.columns)
        .limit(max_rows)
    )


def _collect_features(
    docs: DataFrame, ids_df: DataFrame
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the requested ids that exist in `docs` and their features, sorted by id.

    `ids_df` must be bounded in size. For duplicate ids, the smallest feature vector is kept.
    """

    def featurize_batch(texts: pa.Array) -> dict:
        return {
            "features": pa.array(
                list(extract_text_features(texts)), pa.list_(pa.float64())
            )
        }

    texts_df = docs.select(F.col("doc_id").cast("long"), "text")
    matched_df = texts_df.join(F.broadcast(ids_df.toDF("doc_id")), "doc_id", "semi")
    features_df = with_text_columns(
        matched_df, featurize_batch, "features array<double>"
    )
    table = (
        features_df.groupBy("doc_id").agg(F.min("features")).toArrow().sort_by("doc_id")
    )
    return table[0].to_numpy(), padded_matrix(table[1], _N_FEATURES)


def _build_preference_pairs(
    positives: np.ndarray, negatives: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    if not len(positives) or not len(negatives):
        return positives[:0], negatives[:0]
    n_pairs = PAIRS_PER_DOCUMENT * max(len(positives), len(negatives))
    losers = np.random.default_rng(0).permutation(np.resize(negatives, n_pairs))
    return np.resize(positives, n_pairs), losers


def _fit_pairwise_ranker(
    features: np.ndarray, winners: np.ndarray, losers: np.ndarray
) -> Ranker:
    if not len(winners):
        return Ranker(np.zeros(_N_FEATURES))
    ones = np.ones(len(winners))
    weights = _fit_logistic_regression(
        features[winners] - features[losers], ones, ones, L2_PENALTY
    )
    return Ranker(weights, intercept=-float(np.mean(features @ weights)))


def _calibrate_ranker(
    ranker: Ranker,
    strengths: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
) -> Ranker:
    """Calibrate with Platt scaling. `sample_weights` are the inverse sampling fractions."""
    if not len(labels):
        return ranker
    n_positive = labels.sum()
    n_negative = len(labels) - labels.sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    inputs = np.column_stack((strengths, np.ones(len(labels))))
    slope, intercept = _fit_logistic_regression(
        inputs, targets, sample_weights, L2_PENALTY**2
    )
    return replace(ranker, slope=float(slope), intercept=float(intercept))


def _fit_logistic_regression(
    inputs: np.ndarray,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    l2_penalty: float,
) -> np.ndarray:
    """Minimise the L2-regularised weighted mean logistic loss using damped Newton steps."""
    sample_weights = sample_weights / sample_weights.sum()

    def loss(weights: np.ndarray) -> float:
        logits = inputs @ weights
        log_loss = sample_weights @ (np.logaddexp(0, logits) - targets * logits)
        return log_loss + l2_penalty / 2 * weights @ weights

    weights = np.zeros(inputs.shape[1])
    for _ in range(NEWTON_STEPS):
        probs = _sigmoid(inputs @ weights)
        gradient = (
            inputs.T @ (sample_weights * (probs - targets)) + l2_penalty * weights
        )
        hessian = (inputs.T * (sample_weights * probs * (1 - probs))) @ inputs
        step = np.linalg.solve(hessian + l2_penalty * np.eye(len(weights)), gradient)
        if gradient @ step < 1e-12:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    return weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
