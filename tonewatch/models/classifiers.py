"""Post-level sentiment and news category classifiers, trained on stored labels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewatch.functions.measures import NEGATIVE, POSITIVE
from tonewatch.functions.text import words
from tonewatch.models.training import LearnedModel, TermClassifier, train_test_split
from tonewatch.operators.enrich import with_model_input
from tonewatch.operators.headlines import CATEGORIES
from tonewatch.schemas import HEADLINES, STORIES

# Words that negate the next token; "t" comes from tokenising contractions such as "isn't".
_NEGATIONS = ("not", "no", "never", "hardly", "barely", "t")


class LearnedSentiment(LearnedModel):
    """A ``SentimentModel`` for the enricher, distilled from a more expensive model."""

    @classmethod
    def fit(cls, examples: DataFrame) -> "LearnedSentiment":
        """Train on the ``model_input`` and ``stored_sentiment`` columns."""
        labelled = _with_sentiment_terms(examples).withColumnRenamed(
            "stored_sentiment", "target"
        )
        return cls(
            TermClassifier.fit(labelled, (POSITIVE, NEGATIVE), 1 << 17, smoothing=0.3)
        )

    def classify(self, inputs: DataFrame) -> DataFrame:
        output_columns = {
            "sentiment": F.col("predicted"),
            "confidence": F.col("probability"),
        }
        predictions = self.classifier.predict(_with_sentiment_terms(inputs))
        return predictions.withColumns(output_columns).drop("predicted", "probability")


class LearnedTopics(LearnedModel):
    """A bag-of-words classifier for news categories."""

    @classmethod
    def fit(cls, articles: DataFrame) -> "LearnedTopics":
        """Train on ``text`` and ``topic``, which must be one of the news categories."""
        examples = articles.select(
            words("text").alias("terms"), F.col("topic").alias("target")
        )
        distinct_topics = (
            examples.filter(F.col("target").isin(*CATEGORIES))
            .select("target")
            .distinct()
        )
        topics = sorted(topic for (topic,) in distinct_topics.collect())
        return cls(
            TermClassifier.fit(examples, topics or [None], 1 << 16, smoothing=0.01)
        )

    def predict(self, posts: DataFrame) -> DataFrame:
        """Add ``predicted_topic``, which is null if the training set was empty."""
        predictions = self.classifier.predict(posts.withColumn("terms", words("text")))
        return predictions.withColumnRenamed("predicted", "predicted_topic").drop(
            "probability"
        )


def sentiment_examples(posts: DataFrame) -> DataFrame:
    """Return stored posts with text and a positive or negative label, with a train/test flag."""
    is_labelled = (
        F.col("sentiment").isin(POSITIVE, NEGATIVE) & F.col("text").isNotNull()
    )
    examples = with_model_input(
        train_test_split(posts, "text", "sentiment").filter(is_labelled)
    )
    return examples.select(
        "record_id",
        "model_input",
        F.col("sentiment").alias("stored_sentiment"),
        "held_out",
    )


def topic_examples(posts: DataFrame) -> DataFrame:
    """Return stored stories and categorised articles that have text, with a train/test flag."""
    is_article = (F.col("source") == HEADLINES) & F.col("topic").isin(*CATEGORIES)
    is_eligible = (is_article | (F.col("source") == STORIES)) & F.col(
        "text"
    ).isNotNull()
    examples = train_test_split(posts, "text", "topic").filter(is_eligible)
    return examples.select("record_id", "source", "topic", "text", "held_out")


def _with_sentiment_terms(inputs: DataFrame) -> DataFrame:
    def mark_negation(word: Column, index: Column) -> Column:
        is_negated = F.get("terms", index - 1).isin(*_NEGATIONS)
        return F.when(is_negated, F.concat(F.lit("not "), word)).otherwise(word)

    tokenised = inputs.withColumn("terms", words("model_input"))
    return tokenised.withColumn("terms", F.transform("terms", mark_negation))
