"""Cluster words by co-occurrence, with no limit on vocabulary size.

Each word has edges to the next few words in a comment, so the edge count is at most linear in the
text length. Every word starts in its own group, and groups are merged while the edge weight between
them exceeds that expected by chance (greedy modularity). Each iteration merges many pairs using
joins and aggregations on the edge list, which shrinks as groups merge.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.concurrency import run_each
from martwright.operators.skew import JoinSide
from martwright.storage.scratch import ScratchDir

COOCCURRENCE_WINDOW = 3


def cluster_words(occurrences: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Return each `word` with its `n_uses` and its `group`, labelled by one of the group's words.

    `occurrences` has one row per `comment` and `word`, with the word's `position` in the comment.
    """
    words = occurrences.groupBy("word").agg(
        F.count("*").alias("n_uses"), F.col("word").alias("group")
    )
    edges = _build_cooccurrence_edges(occurrences)
    while True:
        words, edges = run_each(
            occurrences.sparkSession, scratch.materialize, [words, edges]
        )
        merges = _find_group_merges(edges, scratch)
        if merges.isEmpty():
            return words
        words = _apply_group_merges(words, "group", merges)
        edges = _sum_edge_weights(
            _apply_group_merges(
                _apply_group_merges(edges, "group", merges), "other", merges
            )
        )


def _build_cooccurrence_edges(occurrences: DataFrame) -> DataFrame:
    """Build a symmetric co-occurrence edge list with columns `group`, `other` and `weight`."""
    window = Window.partitionBy("comment").orderBy("position")
    next_words = F.array(
        *(F.lead("word", n + 1).over(window) for n in range(COOCCURRENCE_WINDOW))
    )
    contexts = occurrences.select(
        "word", F.array_compact(next_words).alias("following")
    )
    pairs = contexts.select("word", F.explode("following").alias("next"))
    symmetric_edges_expr = "stack(2, word, next, next, word) AS (group, other)"
    return _sum_edge_weights(pairs.selectExpr(symmetric_edges_expr, "1D AS weight"))


def _find_group_merges(edges: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Map each `group` to its merge `target`, the neighbour with the best positive modularity gain.

    The target must have a higher weighted degree (ties broken by label) and no target of its own.
    """
    degrees = scratch.materialize(
        edges.groupBy("group").agg(F.sum("weight").alias("own"))
    )
    total_weight = degrees.agg(F.sum("own")).first()[0] or 1.0
    cross_edges = JoinSide.probed(edges.filter("group != other"), "group", "other")
    pairs = cross_edges.left_join(degrees, "group").left_join(
        degrees.toDF("other", "its"), "other"
    )
    gain = F.col("weight") - F.col("own") * F.col("its") / total_weight
    larger_neighbour = F.expr(
        "if(its > own OR (its = own AND other > group), other, NULL)"
    )
    target = F.max_by(larger_neighbour, F.struct(gain, "its", "other")).alias("target")
    candidates = (
        pairs.rows.filter(gain > 0)
        .groupBy("group")
        .agg(target)
        .filter("target IS NOT NULL")
    )
    sources = candidates.selectExpr("group AS target")
    return scratch.materialize(
        candidates.join(sources, "target", "anti").select("group", "target")
    )


def _apply_group_merges(df: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    joined = (
        JoinSide.probed(df, column)
        .left_join(merges.toDF(column, "target"), column)
        .rows
    )
    return joined.withColumn(column, F.coalesce("target", column)).drop("target")


def _sum_edge_weights(edges: DataFrame) -> DataFrame:
    return edges.groupBy("group", "other").agg(F.sum("weight").alias("weight"))
