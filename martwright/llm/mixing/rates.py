"""Sampling rates that give each domain its share of the tokens, in built-in functions only.

A document belongs to each domain by its posterior, so a rate `r` adds `r * tokens * posterior`
expected tokens to every domain at once. The rates are the least-squares solution of "expected
tokens = target" with no rate below zero, found by accelerated projected gradient descent. They
stay in a DataFrame: a step is one aggregate, which returns one number per domain.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.mixing.domains import DomainClassifier, text_key
from martwright.llm.support.tables import uniform_draw, join_lookup
from martwright.storage.scratch import ScratchDir, materialize

# The fit ends when a step moves no domain's expected tokens by more than this part of the budget.
TOLERANCE = 1e-5
MAX_STEPS = 200
# The rates are stored after this many steps, which keeps the expression that gives them short.
STEPS_PER_TABLE = 8


@dataclass(frozen=True)
class Mixture:
    """Fitted rates by `text_key`, and the tokens that each domain has, should get and gets."""

    rates: DataFrame
    available: dict[str, float]
    targets: dict[str, float]
    expected: dict[str, float]

    def with_rates(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Add `n_tokens`, `posteriors`, `rate` and `copies`, replacing columns of these names.

        `copies` is the rate rounded up or down by a draw from `doc_id`, text and `seed`, so that
        it equals the rate on average. Rows that are equal in both are drawn alike.
        """
        return _with_copy_counts(docs, self.rates, seed)

    def sample(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """The mixed corpus: each row of `docs`, unchanged, as often as `with_rates` says."""
        rows = docs.select("doc_id", "text", F.struct("*").alias("row"))
        drawn = _with_copy_counts(
            rows, self.rates.select("text_key", "rate"), seed
        ).filter("copies > 0")
        return drawn.select("row", F.expr("explode(sequence(1, copies))")).select(
            "row.*"
        )


def fit_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float] | None = None,
    temperature: float = 2.0,
    token_budget: float | None = None,
) -> Mixture:
    """Fit a rate for every text of `docs`, so that the domains share `token_budget` by `weights`.

    Without weights, a domain's is its available tokens to the power of 1 / `temperature`. A domain
    that the weights leave out gets none. The budget defaults to the tokens of `docs`. Targets
    that no rates can meet are approached as closely as possible, as `Mixture.expected` shows.

    Texts of any length are taken whole. Equal texts get equal rates, and each of their rows counts.
    Null and empty texts add no tokens and get the rate 0. With a classifier that knows no domain,
    all other texts get the one rate that meets the budget. An empty table gives an empty mixture.
    """
    domains = classifier.domains
    with ScratchDir(docs.sparkSession) as scratch:
        texts = scratch.materialize(classifier.memberships(docs))
        total, *available = _expected_tokens(texts, F.lit(1.0), len(domains))
        budget = total if token_budget is None else token_budget
        if weights is None:
            shares = [tokens ** (1 / temperature) for tokens in available]
        else:
            shares = _get_domain_weights(weights, domains)
        targets = [budget * share / (sum(shares) or 1) for share in shares]
        start = budget / total if total else 0.0
        texts, expected = _optimize_rates(texts, start, available, targets, scratch)
        by_domain = F.map_from_arrays(
            F.lit(domains).cast("array<string>"), "posteriors"
        )
        rates = texts.select(
            "text_key",
            "n_tokens",
            by_domain.alias("posteriors"),
            F.expr("if(n_tokens = 0, 0D, rate) AS rate"),
        )
        named = (
            dict(zip(domains, values)) for values in (available, targets, expected)
        )
        return Mixture(materialize(rates), *named)


def _with_copy_counts(docs: DataFrame, rates: DataFrame, seed: int) -> DataFrame:
    # Drawn before the join, which then carries the text only if the caller goes on to read it.
    draw = uuid4().hex
    drawn = docs.withColumn(draw, uniform_draw("doc_id", text_key(), F.lit(seed)))
    rated = join_lookup(drawn, text_key(), rates, "text_key")
    return rated.withColumn("copies", F.floor(F.col("rate") + F.col(draw))).drop(draw)


def _get_domain_weights(
    weights: Mapping[str, float], domains: Sequence[str]
) -> list[float]:
    if min(weights.values(), default=0) < 0 or not any(weights.values()):
        raise ValueError("no weight may be negative, and one must be positive")
    if domains and (unknown := sorted(set(weights) - set(domains))):
        raise ValueError(f"the classifier does not know the domains {unknown}")
    return [weights.get(domain, 0.0) for domain in domains]


def _expected_tokens(texts: DataFrame, rate: Column, n_domains: int) -> list[float]:
    """The tokens that sampling at `rate` yields in all, and then those of each domain."""
    tokens = rate * F.col("n_rows") * F.col("n_tokens")
    parts = [
        tokens,
        *(tokens * F.col("posteriors")[domain] for domain in range(n_domains)),
    ]
    return [value or 0.0 for value in texts.agg(*map(F.sum, parts)).first()]


def _optimize_rates(
    texts: DataFrame,
    start: float,
    available: Sequence[float],
    targets: Sequence[float],
    scratch: ScratchDir,
) -> tuple[DataFrame, list[float]]:
    """Add the fitted `rate` to `texts`, and return the expected tokens of each domain as well.

    A domain's squared error is divided by its available tokens, and a text's gradient by the
    text's tokens. Then a step of length 1 is safe for any corpus, and length favours no text.
    """
    texts = texts.withColumns({"rate": F.lit(start), "earlier_rate": F.lit(start)})
    expected = earlier = [start * tokens for tokens in available]
    for step in range(MAX_STEPS if any(available) else 0):
        momentum = max(0.0, (step - 1) / (step + 2))
        # Expected tokens are linear in the rates, so those at the look-ahead point need no pass.
        errors = [
            (now + momentum * (now - before) - target) / (tokens or math.inf)
            for now, before, target, tokens in zip(
                expected, earlier, targets, available
            )
        ]
        gradient = sum(
            F.col("posteriors")[domain] * error for domain, error in enumerate(errors)
        )
        ahead = F.col("rate") + momentum * (F.col("rate") - F.col("earlier_rate"))
        projected = F.greatest(ahead - gradient, F.lit(0.0))
        texts = texts.withColumns({"rate": projected, "earlier_rate": F.col("rate")})
        if (step + 1) % STEPS_PER_TABLE == 0:
            texts = scratch.materialize(texts)
        history = earlier, expected
        earlier, expected = (
            expected,
            _expected_tokens(texts, F.col("rate"), len(targets))[1:],
        )
        moved = max(
            abs(now - then) for past in history for now, then in zip(expected, past)
        )
        if moved <= TOLERANCE * sum(targets):
            break
    return texts, expected
