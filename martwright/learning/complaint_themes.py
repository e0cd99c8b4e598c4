"""Extract recurring themes from negative review comments and attribute them to sellers.

The method is language-agnostic. The complaint vocabulary consists of words significantly more
frequent in negative reviews than in others, and a theme is a cluster of those words that co-occur.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.arithmetic import safe_divide
from martwright.learning.order_model import get_order_sellers
from martwright.learning.word_groups import cluster_words
from martwright.models.measures import LOW_SCORE
from martwright.operators.skew import JoinSide
from martwright.operators.windows import with_running_total
from martwright.storage.scratch import ScratchDir, materialize

# Thresholds for the complaint vocabulary: the number of complaints containing a word, its lift
# over other comments, and its z-score against the frequency expected by chance.
MIN_COMPLAINTS = 3
MIN_LIFT = 2
MIN_Z_SCORE = 3
WORDS_IN_LABEL = 6


def seller_themes(reviews_df: DataFrame, items_df: DataFrame) -> DataFrame:
    """Return one row per (theme, seller) pair with at least one complaint.

    `theme_share` is the theme's share of the seller's complaints, and `lift` divides that by its
    share of all complaints. A complaint is attributed to every seller on its order, or to a null
    `seller_id` if there is none. Complaints that match no theme are assigned to theme 0.
    """
    with ScratchDir(reviews_df.sparkSession) as scratch:
        tokenized_df = tokenize_reviews(reviews_df).withColumn(
            "comment", F.monotonically_increasing_id()
        )
        comments_df = scratch.materialize(tokenized_df)
        occurrences_df = scratch.materialize(
            _get_complaint_word_occurrences(comments_df)
        )
        words_df = find_themes(occurrences_df, scratch)
        complaints_df = comments_df.filter("is_complaint").join(
            _assign_comment_themes(occurrences_df, words_df), "comment", "left"
        )
        order_themes_df = complaints_df.groupBy(
            "order_id", F.zeroifnull("theme").alias("theme")
        ).count()
        order_themes_df = materialize(order_themes_df)
        totals_df = order_themes_df.groupBy("theme").agg(
            F.sum("count").alias("theme_complaints")
        )
        themes_df = materialize(
            totals_df.join(_build_theme_labels(words_df), "theme", "left").fillna("")
        )
    total_complaints = themes_df.agg(F.sum("theme_complaints")).first()[0] or 0
    sellers = JoinSide.probed(get_order_sellers(items_df), "order_id")
    share = safe_divide(
        "complaints", F.sum("complaints").over(Window.partitionBy("seller_id"))
    )
    return (
        JoinSide(order_themes_df)
        .left_join(sellers, "order_id")
        .rows.groupBy("theme", "seller_id")
        .agg(F.sum("count").alias("complaints"))
        .join(themes_df, "theme")
        .select(
            "theme",
            "top_words",
            "theme_complaints",
            "seller_id",
            "complaints",
            share.alias("theme_share"),
            safe_divide(share * total_complaints, "theme_complaints").alias("lift"),
        )
    )


def tokenize_reviews(reviews_df: DataFrame) -> DataFrame:
    """Return (order_id, is_complaint, distinct words) per deduplicated, scored review with text."""
    text = F.lower(F.concat_ws(" ", "review_comment_title", "review_comment_message"))
    words = F.array_distinct(F.regexp_extract_all("text", F.lit(r"([\p{L}\p{M}]{2,})")))
    return (
        reviews_df.select("review_id", "order_id", "review_score", text.alias("text"))
        .filter("review_score IS NOT NULL AND text != ''")
        .distinct()
        .select(
            "order_id",
            (F.col("review_score") <= LOW_SCORE).alias("is_complaint"),
            words.alias("words"),
        )
        .filter("size(words) > 0")
    )


def find_themes(occurrences_df: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Return each `word` with its `n_uses` and `theme`, excluding singleton clusters.

    Themes are numbered from 1 in descending order of total word occurrences.
    """
    words_df = cluster_words(occurrences_df, scratch)
    clusters_df = words_df.groupBy("group").agg(
        F.sum("n_uses").alias("volume"), F.count("*").alias("size")
    )
    sort_order = [F.desc("volume"), F.asc("group")]
    ranked_df = with_running_total(clusters_df.filter("size > 1"), "volume", sort_order)
    theme_ids_df = ranked_df.selectExpr("group", "int(position) AS theme")
    word_themes_df = (
        JoinSide.probed(words_df, "group").left_join(theme_ids_df, "group").rows
    )
    return scratch.materialize(word_themes_df.filter("theme IS NOT NULL").drop("group"))


def _assign_comment_themes(occurrences_df: DataFrame, words_df: DataFrame) -> DataFrame:
    """Assign each `comment` its most-matched `theme`, if any, breaking ties by lowest theme ID."""
    matches_df = (
        JoinSide.probed(occurrences_df, "word")
        .left_join(words_df, "word")
        .rows.filter("theme IS NOT NULL")
    )
    counts_df = matches_df.groupBy("comment", "theme").count()
    return counts_df.groupBy("comment").agg(
        F.expr("max_by(theme, (count, -theme)) AS theme")
    )


def _build_theme_labels(words_df: DataFrame) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("theme").orderBy(F.desc("n_uses"), "word")
    )
    top_words_df = words_df.withColumn("place", rank).filter(
        F.col("place") <= WORDS_IN_LABEL
    )
    sorted_words = F.sort_array(F.collect_list(F.struct("place", "word")))["word"]
    return top_words_df.groupBy("theme").agg(
        F.array_join(sorted_words, ", ").alias("top_words")
    )


def _get_complaint_word_occurrences(comments_df: DataFrame) -> DataFrame:
    complaints_df = comments_df.filter("is_complaint")
    occurrences_df = complaints_df.select(
        "comment", F.posexplode("words").alias("position", "word")
    )
    joined_df = (
        JoinSide.probed(occurrences_df, "word")
        .left_join(_build_complaint_vocabulary(comments_df), "word")
        .rows
    )
    return joined_df.filter("bad IS NOT NULL").drop("bad", "other")


def _build_complaint_vocabulary(comments_df: DataFrame) -> DataFrame:
    is_complaint = F.col("is_complaint")
    count_exprs = [
        F.count_if(is_complaint).alias("bad"),
        F.count_if(~is_complaint).alias("other"),
    ]
    total_complaints, total_other = comments_df.agg(*count_exprs).first()
    words_df = (
        comments_df.select("is_complaint", F.explode("words").alias("word"))
        .groupBy("word")
        .agg(*count_exprs)
        .filter(F.col("bad") >= MIN_COMPLAINTS)
    )
    if total_complaints and total_other:
        n_complaints = F.col("bad")
        n_other = F.col("other")
        base_rate = total_complaints / (total_complaints + total_other)
        z_score = (n_complaints - base_rate * (n_complaints + n_other)) / F.sqrt(
            (n_complaints + n_other) * base_rate * (1 - base_rate)
        )
        meets_min_lift = (
            n_complaints / total_complaints >= MIN_LIFT * n_other / total_other
        )
        words_df = words_df.filter(meets_min_lift & (z_score >= MIN_Z_SCORE))
    return words_df
