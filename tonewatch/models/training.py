"""Shared training utilities: the archive's train/test split and a term-based classifier."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewatch.functions.evaluation import with_pushdown_barrier
from tonewatch.functions.time import to_utc_date
from tonewatch.operators.dedup import deduplicate_stored_posts
from tonewatch.sources.files import Location

Scores = dict[str, float | None]


def train_test_split(
    posts: DataFrame, *columns: str, held_out_days: int = 3
) -> DataFrame:
    """Deduplicate posts and flag those first ingested in the archive's last days as ``held_out``.

    Splitting by time after deduplication prevents leakage between the training and test sets.
    """
    last_date = posts.agg(to_utc_date(F.max("ingest_ts"))).scalar()
    is_recent = to_utc_date("ingest_ts") > F.date_sub(last_date, held_out_days)
    return deduplicate_stored_posts(posts, *columns).withColumn("held_out", is_recent)


def accuracy(predictions: DataFrame, is_correct: Column) -> Scores:
    """Return the number of ``examples`` and the fraction predicted correctly."""
    scores = F.count("*").alias("examples"), F.avg(is_correct.cast("int")).alias(
        "accuracy"
    )
    return predictions.agg(*scores).first().asDict()


@dataclass(frozen=True)
class TermClassifier:
    """A Naive Bayes classifier over binary presence features from ``terms``.

    Training is one pass that sums counts within each task. Terms are hashed into a fixed number
    of buckets, so the model's size does not depend on the data.
    """

    classes: tuple[str | None, ...]
    model: NaiveBayesModel

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        classes: Sequence[str | None],
        num_buckets: int,
        smoothing: float,
    ) -> "TermClassifier":
        """Train on ``terms`` and ``target``, which must be one of ``classes``."""
        class_index = F.array_position(_as_array(classes), F.col("target")) - 1
        # NaiveBayes indexes only classes seen in training, so add an empty example for each class.
        placeholders = examples.sparkSession.range(
            len(classes), numPartitions=1
        ).select(F.array(), "id")
        labelled = examples.select("terms", class_index.alias("label")).union(
            placeholders
        )
        estimator = NaiveBayes(
            smoothing=smoothing, rawPredictionCol="", predictionCol=""
        )
        return cls(tuple(classes), estimator.fit(_hash_terms(labelled, num_buckets)))

    @classmethod
    def load(cls, folder: Location) -> "TermClassifier":
        classes = tuple((folder / "classes.json").read_json())
        return cls(classes, NaiveBayesModel.load((folder / "weights").path))

    def save(self, folder: Location) -> None:
        """Write the model to a new folder."""
        self.model.save((folder / "weights").path)
        (folder / "classes.json").write_json(self.classes)

    def predict(self, df: DataFrame) -> DataFrame:
        """Replace ``terms`` with the ``predicted`` class and its ``probability``."""
        passthrough_columns = [name for name in df.columns if name != "terms"]
        scored = self.model.transform(_hash_terms(df, self.model.numFeatures))
        probabilities = with_pushdown_barrier(vector_to_array("probability")).alias(
            "_chances"
        )
        max_probability = F.array_max("_chances")
        class_index = (F.array_position("_chances", max_probability) - 1).cast("int")
        predicted = F.get(_as_array(self.classes), class_index).alias("predicted")
        return scored.select(*passthrough_columns, probabilities).select(
            *passthrough_columns, predicted, max_probability.alias("probability")
        )


@dataclass(frozen=True)
class LearnedModel:
    """Base class for models backed by a ``TermClassifier``. Subclasses extract the terms."""

    classifier: TermClassifier

    @classmethod
    def load(cls, folder: Location) -> Self:
        return cls(TermClassifier.load(folder))

    def save(self, folder: Location) -> None:
        self.classifier.save(folder)


def _as_array(classes: Sequence[str | None]) -> Column:
    return F.lit(list(classes)).cast("array<string>")


def _hash_terms(df: DataFrame, num_buckets: int) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=num_buckets, binary=True
    )
    return hashing_tf.transform(df)
