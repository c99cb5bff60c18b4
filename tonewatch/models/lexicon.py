"""Learn a sentiment lexicon from stored labels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonewatch.functions.measures import (
    NEGATIVE,
    POSITIVE,
    sentiment_counts,
    widen_count,
)
from tonewatch.functions.text import coalesce_empty, words
from tonewatch.operators.dedup import deduplicate_stored_posts
from tonewatch.operators.enrich import with_model_input
from tonewatch.sources.scratch import materialize

# Never occurs as a real word. It is added to every post, so its counts are the corpus totals.
_ALL_POSTS_SENTINEL = ""


def word_sentiment_stats(posts: DataFrame) -> DataFrame:
    """Return post counts and sentiment polarity for each word in ``terms``.

    ``likelihood_ratio`` is the word's smoothed frequency in positive posts divided by its smoothed
    frequency in negative posts. ``polarity`` is positive if that ratio is at least 1.
    """
    word = F.explode(F.array_union("terms", F.array(F.lit(_ALL_POSTS_SENTINEL)))).alias(
        "word"
    )
    counts = posts.select(word, "sentiment").groupBy("word")
    counts = materialize(
        counts.agg(F.count("*").alias("posts"), *sentiment_counts()), "word-tones"
    )
    totals = counts.filter(F.col("word") == _ALL_POSTS_SENTINEL).drop("word").collect()
    _, total_positive, total_negative = totals[0] if totals else (0, 0, 0)
    positive_score = widen_count(F.col(POSITIVE) + 1) * (total_negative + 2)
    negative_score = widen_count(F.col(NEGATIVE) + 1) * (total_positive + 2)
    return counts.filter(F.col("word") != _ALL_POSTS_SENTINEL).select(
        "*",
        (positive_score.cast("double") / negative_score.cast("double")).alias(
            "likelihood_ratio"
        ),
        F.when(positive_score >= negative_score, POSITIVE)
        .otherwise(NEGATIVE)
        .alias("polarity"),
    )


def learn_lexicon(posts: DataFrame, min_posts: int = 5) -> DataFrame:
    """Return the polarity of each word in at least ``min_posts`` deduplicated, labelled posts."""
    labelled = deduplicate_stored_posts(posts, "text", "sentiment").filter(
        F.col("sentiment").isin(POSITIVE, NEGATIVE)
    )
    tokenised = with_model_input(labelled).withColumn(
        "terms", words(coalesce_empty("model_input"))
    )
    return (
        word_sentiment_stats(tokenised)
        .filter(F.col("posts") >= min_posts)
        .select(
            "word",
            F.col(POSITIVE).alias("positive_posts"),
            F.col(NEGATIVE).alias("negative_posts"),
            "likelihood_ratio",
            "polarity",
        )
    )


def with_lexicon_polarity(learned_lexicon: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add each learned word's ``listed_polarity`` from ``lexicon``, or null if it has no match."""
    polarity_lookup = lexicon.select("word", F.col("polarity").alias("listed_polarity"))
    return learned_lexicon.join(polarity_lookup, "word", "left")
