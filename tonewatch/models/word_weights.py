"""Weight words by how well they discriminate between topics. All weights are positive."""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewatch.functions.measures import NEGATIVE, POSITIVE, sentiment_counts

# Keeps the stop word, capitalisation and collocation penalties from reducing a weight to zero.
_FLOOR = 0.05
# Document frequency at which shrinkage halves a word's IDF weight.
_SHRINKAGE_PRIOR_POSTS = 5


def subject_weights(texts: DataFrame) -> DataFrame:
    """Compute (word, posts, weight) from ``spellings``, lowercase ``terms`` and ``sentiment``.

    Weight increases with inverse document frequency (IDF) and burstiness (repetition within a
    post). Very rare words, stop words, proper nouns, words in fixed collocations and words
    significantly associated with one sentiment label are down-weighted.
    """
    num_terms = F.size("terms").cast("double")
    totals = texts.agg(
        F.count("*"), *sentiment_counts(), F.sum(num_terms * (num_terms - 1))
    ).first()
    total_posts, total_positive, total_negative, total_pairs = (
        max(1, total or 0) for total in totals
    )
    doc_freq = F.col("posts")
    term_freq = F.col("uses")
    positive = F.col(POSITIVE) + 1
    negative = F.col(NEGATIVE) + 1

    idf_weight = (
        F.log1p(total_posts / doc_freq) ** 2
        * doc_freq
        / (doc_freq + _SHRINKAGE_PRIOR_POSTS)
    )
    expected_repeats = F.col("company") ** 2 / (2 * total_pairs)
    burstiness = F.log1p((term_freq - doc_freq + 1.5) / (expected_repeats + 1))
    is_stop_word = F.col("word").isin(StopWordsRemover.loadDefaultStopWords("english"))
    content_word_factor = (
        F.when(is_stop_word, 0).otherwise(F.col("in_lower_case") / term_freq) + _FLOOR
    )
    collocation_factor = (1 - F.col("with_usual_neighbour") / term_freq + _FLOOR) ** 2
    polarity_strength = F.abs(
        F.log(positive / negative * (total_negative / total_positive))
    ) - F.sqrt(1 / positive + 1 / negative)
    neutrality = 1 / (1 + (4 * F.greatest(polarity_strength, F.lit(0))) ** 2)
    weight = (
        idf_weight * burstiness * content_word_factor * collocation_factor * neutrality
    )
    return _word_statistics(texts).select("word", "posts", weight.alias("weight"))


def _word_statistics(texts: DataFrame) -> DataFrame:
    def word_at(offset: int) -> Column:
        return F.get("terms", F.col("at") + offset)

    occurrences = texts.select("*", F.posexplode("terms").alias("at", "word")).select(
        "word",
        (F.get("spellings", "at") == F.col("word")).alias("is_lower_case"),
        (F.size("terms") - 1).alias("company"),
        F.posexplode(F.array(word_at(-1), word_at(1))).alias("side", "neighbour"),
    )
    neighbour_counts = occurrences.groupBy("word", "side", "neighbour").agg(
        F.count("*").alias("uses"),
        F.count_if("is_lower_case").alias("in_lower_case"),
        F.sum("company").alias("company"),
    )
    # Halve the sums: each occurrence was counted for both its left and right neighbour.
    word_counts = neighbour_counts.groupBy("word").agg(
        *(
            (F.sum(name) / 2).alias(name)
            for name in ("uses", "in_lower_case", "company")
        ),
        F.max(F.nvl2("neighbour", "uses", F.lit(0))).alias("with_usual_neighbour"),
    )
    post_words = texts.select(
        F.explode(F.array_distinct("terms")).alias("word"), "sentiment"
    )
    post_counts = post_words.groupBy("word").agg(
        F.count("*").alias("posts"), *sentiment_counts()
    )
    return post_counts.join(word_counts, "word")
