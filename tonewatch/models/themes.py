"""Discover themes by clustering post embeddings with spherical k-means.

Each iteration uses all posts and words. Words are hashed into a fixed number of buckets, so model
size does not depend on the data. Posts are compared by cosine similarity, so short and long posts
have equal weight (Dhillon and Modha, "Concept decompositions for large sparse text data
using clustering", 2001).
"""

from itertools import combinations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonewatch.functions.measures import (
    NEGATIVE,
    POSITIVE,
    net_sentiment,
    sentiment_counts,
)
from tonewatch.functions.text import coalesce_empty
from tonewatch.models.embedding import embed
from tonewatch.models.word_weights import subject_weights
from tonewatch.operators.dedup import deduplicate_stored_posts
from tonewatch.sources.scratch import materialize

# HTML tags, HTML entities and URLs.
_MARKUP = r"<[^<>]*>|&#?\w+;|https?://\S+"

# Over-cluster: with one centroid per theme, k-means often splits one topic and merges two others.
_CLUSTERS_PER_THEME = 3


def discover_themes(
    posts: DataFrame,
    themes: int = 10,
    words_shown: int = 10,
    num_buckets: int = 1 << 16,
    passes: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Return each theme's top words, post volume and sentiment, numbered by descending volume.

    Posts are deduplicated and assigned to their nearest theme. Posts with no words are grouped
    into a row with a null theme.
    """
    plain_text = F.regexp_replace(coalesce_empty("text"), _MARKUP, " ")
    raw_tokens = F.regexp_extract_all(plain_text, F.lit(r"\p{L}+"), 0).alias(
        "spellings"
    )
    texts = deduplicate_stored_posts(posts, "text", "sentiment").select(
        raw_tokens, "sentiment"
    )
    terms = F.transform("spellings", lambda word: F.lower(word))
    texts = materialize(texts.withColumn("terms", terms), "theme-terms")
    weights = materialize(subject_weights(texts), "word-weights")

    non_empty_texts = texts.filter(F.size("terms") > 0)
    assignments = texts.filter(F.size("terms") == 0).withColumn(
        "index", F.lit(None).cast("int")
    )
    if not non_empty_texts.isEmpty():
        vectors = materialize(
            embed(non_empty_texts, weights, num_buckets, themes, passes, seed),
            "theme-vectors",
        )
        kmeans = KMeans(k=_CLUSTERS_PER_THEME * themes, maxIter=passes, seed=seed)
        model = kmeans.setDistanceMeasure("cosine").fit(vectors)
        cluster_to_theme = _merge_clusters(
            np.array(model.clusterCenters()), model.summary.clusterSizes, themes
        )
        clustered = model.transform(vectors).withColumn(
            "index", F.get(F.lit(cluster_to_theme), "prediction")
        )
        assignments = assignments.union(clustered.select(*assignments.columns))

    rank_window = Window.orderBy(F.col("index").isNull(), F.desc("posts"), "index")
    theme_counts = assignments.groupBy("index").agg(
        F.count("*").alias("posts"), *sentiment_counts()
    )
    return theme_counts.join(
        _typical_words(assignments, weights, words_shown), "index", "left"
    ).select(
        F.when(F.col("index").isNotNull(), F.row_number().over(rank_window)).alias(
            "theme"
        ),
        "typical_words",
        "posts",
        (F.col("posts") / F.sum("posts").over(Window.partitionBy())).alias("share"),
        POSITIVE,
        NEGATIVE,
        net_sentiment(),
    )


def _merge_clusters(centroids: np.ndarray, sizes: list[int], themes: int) -> list[int]:
    """Map clusters to themes by greedily merging the pair with the smallest coherence loss."""
    cluster_sums = centroids * np.array(sizes[: len(centroids)])[:, None]
    gram_matrix = cluster_sums @ cluster_sums.T
    labels = np.arange(len(centroids))

    def coherence(*group_labels: int) -> float:
        member_mask = np.isin(labels, group_labels)
        return np.sqrt(member_mask @ gram_matrix @ member_mask)

    while len(remaining := np.unique(labels)) > themes:
        target_label, source_label = min(
            combinations(remaining, 2),
            key=lambda pair: sum(map(coherence, pair)) - coherence(*pair),
        )
        labels[labels == source_label] = target_label
    return labels.tolist()


def _typical_words(assignments: DataFrame, weights: DataFrame, top_n: int) -> DataFrame:
    """Return (index, typical_words): top words per theme by weight, frequency and exclusivity."""
    theme_words = assignments.select(
        "index", F.explode(F.array_distinct("terms")).alias("word")
    )
    counts = theme_words.groupBy("index", "word").count().join(weights, "word")
    score = F.col("weight") * F.col("count") * (F.col("count") / F.col("posts")) ** 2
    scored = counts.withColumn("score", score)
    rank_window = Window.partitionBy("index").orderBy(F.desc("score"), "word")
    top_words = scored.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= top_n
    )
    sorted_words = F.sort_array(F.collect_list(F.struct("rank", "word")))["word"]
    return top_words.groupBy("index").agg(sorted_words.alias("typical_words"))
