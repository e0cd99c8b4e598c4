"""Soft domain membership of texts, by naive Bayes on hashed words, in built-in functions only."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.support.sampling import sample_per_label
from martwright.storage.scratch import materialize

# The model has one row per bucket at most, which is why it may be broadcast.
WORD_BUCKETS = 2**16
TEXTS_PER_DOMAIN = 2_000
# The part of a word's probability that all domains share, so that no single word rules one out.
SHARED_PROBABILITY = 0.1


def text_key() -> Column:
    """A number that stands for a row's text. A null text is the empty one."""
    return F.xxhash64(_text())


@dataclass(frozen=True)
class DomainClassifier:
    """`weights` has per word `bucket` its log-likelihood `evidence_<n>` for the nth domain."""

    domains: list[str]
    weights: DataFrame

    def memberships(self, docs: DataFrame) -> DataFrame:
        """Per distinct text: its `text_key`, `n_rows`, `n_tokens` and `posteriors` by domain.

        Tokens are the words between white space. Words are not independent, so their evidence is
        divided by the root of their number. Without a known word all domains are equally likely.
        """
        evidence = [f"evidence_{position}" for position in range(len(self.domains))]
        keyed = docs.select(text_key().alias("text_key"), _words().alias("words"))
        words = keyed.select(
            "text_key", F.posexplode("words").alias("position", "word")
        )
        sums = (
            words.join(F.broadcast(self.weights), _bucket() == F.col("bucket"), "left")
            .groupBy("text_key")
            .agg(
                F.expr("count_if(position = 0) AS n_rows"),
                F.expr("count_if(word != '') DIV count_if(position = 0) AS n_tokens"),
                F.array(*(F.zeroifnull(F.sum(name)) for name in evidence)).alias(
                    "evidence"
                ),
            )
        )
        damping = "n_rows * sqrt(greatest(n_tokens, 1))"
        odds = f"transform(evidence, e -> exp((e - array_max(evidence)) / ({damping})))"
        return sums.withColumn("odds", F.expr(odds)).selectExpr(
            "text_key",
            "n_rows",
            "n_tokens",
            "transform(odds, o -> o / aggregate(odds, 0D, (sum, x) -> sum + x)) AS posteriors",
        )


def fit_domain_classifier(
    labelled: DataFrame, domain: str, texts_per_domain: int = TEXTS_PER_DOMAIN
) -> DomainClassifier:
    """Learn the values of the column `domain` from about `texts_per_domain` texts of each.

    Rows without a domain or a text teach nothing; if there are no others, there are no domains.
    """
    sample = sample_per_label(labelled, domain, texts_per_domain)
    positions = range(len(sample.labels))
    per_domain = [F.expr(f"count_if(label = {p}) AS n_{p}") for p in positions]
    counts = materialize(
        sample.rows.select("label", F.explode(_words()).alias("word"))
        .filter("word != ''")
        .groupBy(_bucket().alias("bucket"))
        .agg(F.count("*").alias("n"), *per_domain)
    )
    total, *totals = counts.agg(
        F.sum("n"), *(F.sum(f"n_{p}") for p in positions)
    ).first()
    shared = SHARED_PROBABILITY * F.col("n") / (total or 1)
    evidence = [
        F.log(shared + (1 - SHARED_PROBABILITY) * F.col(f"n_{p}") / (totals[p] or 1))
        for p in positions
    ]
    weights = counts.select(
        "bucket", *(e.alias(f"evidence_{p}") for p, e in enumerate(evidence))
    )
    return DomainClassifier(sample.labels, weights)


def _text() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def _words() -> Column:
    """The words of a text, and empty strings where it starts or ends without one."""
    return F.split(_text(), r"\s+")


def _bucket() -> Column:
    return F.when(F.col("word") != "", F.pmod(F.hash("word"), F.lit(WORD_BUCKETS)))
