"""Language identification by lowest cross-entropy across character n-gram models."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewatch.llm.batches import Batches, Ragged, map_batches, slice_by_size
from tonewatch.llm.kneser_ney import KneserNey, Ngrams
from tonewatch.llm.rows import coalesce_empty
from tonewatch.session import ship_library
from tonewatch.sources.scratch import materialize

UNDETERMINED = "und"

_SLICE_BYTES = 1 << 21
_MAX_LANGUAGES = 512
_CALIBRATION_FOLDS = 5
_MIN_CALIBRATION_TEXTS = 10
_TARGET_RECALL = 0.999
_TARGET_FALSE_POSITIVE_RATE = 0.02
_TEMPERATURES = 2.0 ** np.arange(12)


@dataclass(frozen=True)
class LanguageIdentifier:
    """Classifier with one model and one rejection threshold (bits per character) per language."""

    order: int
    languages: Sequence[str]
    models: Sequence[KneserNey]
    limits: np.ndarray
    temperature: float = 1.0

    @classmethod
    def train(
        cls,
        labelled: DataFrame,
        order: int = 4,
        rows_per_language: int = 5000,
        max_ngrams: int = 2_000_000,
    ) -> "LanguageIdentifier":
        """Train on about ``rows_per_language`` full texts per language from (text, lang) rows.

        Texts are sampled by hash and deduplicated. Rows with a null in either column are ignored.
        Only the ``max_ngrams`` most frequent n-grams are kept across all models, which bounds the
        data collected and broadcast.

        A fifth of the sample is held out to calibrate the rejection thresholds and the temperature.
        The final models are fitted on the whole sample.
        """
        languages, sample = _sample_by_language(labelled, rows_per_language)
        ngram_counts = _count_ngrams(sample, order)
        top_ngrams = ngram_counts.orderBy(
            F.desc("everywhere"), "language", "ngram"
        ).limit(max_ngrams)
        table = top_ngrams.toArrow()
        ngrams = Ragged.from_arrow(
            table["ngram"].combine_chunks(), "<u4"
        ).values.reshape(-1, order)
        language_ids = table["language"].to_numpy()

        def fit_models(count_column: str) -> list[KneserNey]:
            counts = table[count_column].to_numpy()
            masks = (language_ids == language for language in range(len(languages)))
            return [KneserNey.estimate(ngrams[mask], counts[mask]) for mask in masks]

        uncalibrated = cls(
            order,
            languages,
            fit_models("outside_trial"),
            np.full(len(languages), np.inf),
        )
        calibrated = uncalibrated._calibrated(sample.filter("in_trial"))
        # Drop labels with no n-grams: their uniform models would attract texts in other languages.
        has_ngrams = np.isin(range(len(languages)), language_ids)
        trained_languages = list(compress(languages, has_ngrams))
        models = list(compress(fit_models("everywhere"), has_ngrams))
        return cls(
            order,
            trained_languages,
            models,
            calibrated.limits[has_ngrams],
            calibrated.temperature,
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return (doc_id, lang_pred, score, cross_entropy, rejected) for each row's full text.

        ``score`` is the posterior probability of the prediction among the trained languages, with
        ties broken alphabetically. A text is ``rejected`` if its cross-entropy exceeds the
        predicted language's threshold.

        A text that is null or has no letters is ``und`` with a score of 0, and is rejected. If no
        language was trained, all other texts are also ``und`` but are not rejected. Rows are scored
        independently, including duplicates and rows with a null id. Other columns are ignored.
        """
        return docs.select("doc_id", self._verdict(docs).alias("v")).select(
            "doc_id", "v.*"
        )

    def drop_rejected(self, docs: DataFrame) -> DataFrame:
        """Filter to the rows that ``identify`` accepts, keeping all columns. Does not shuffle."""
        return docs.filter(~self._verdict(docs)["rejected"])

    def _verdict(self, docs: DataFrame) -> Column:
        ship_library(docs.sparkSession)
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        @F.arrow_udf(
            "lang_pred string, score double, cross_entropy double, rejected boolean"
        )
        def predict(texts: pa.Array) -> pa.Array:
            chunks = slice_by_size(texts, _SLICE_BYTES)
            return pa.concat_arrays(
                [broadcast_model.value._decide(texts[c].to_pylist()) for c in chunks]
            )

        return predict(F.make_valid_utf8(coalesce_empty("text")))

    def _decide(self, texts: list[str]) -> pa.Array:
        has_letters = np.array([any(map(str.isalpha, text)) for text in texts])
        predicted = np.full(len(texts), len(self.languages))
        score = np.zeros(len(texts))
        min_entropy = np.zeros(len(texts))
        scorable = has_letters & bool(self.languages)
        if scorable.any():
            entropies, lengths = self._cross_entropies(texts)
            predicted[scorable] = entropies.argmin(axis=1)[scorable]
            min_entropy = entropies.min(axis=1)
            score[scorable] = _compute_posteriors(
                entropies, lengths, self.temperature
            ).max(axis=1)[scorable]
        columns = {
            "lang_pred": pa.array([*self.languages, UNDETERMINED]).take(predicted),
            "score": score,
            "cross_entropy": pa.array(min_entropy, mask=~scorable),
            "rejected": ~has_letters
            | (min_entropy > np.append(self.limits, np.inf)[predicted]),
        }
        return pa.record_batch(columns).to_struct_array()

    def _cross_entropies(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return bits per character for each (text, language), and the normalised text lengths."""
        ngrams = Ngrams.of(texts, self.order)
        entropies = [ngrams.means(model.bits(ngrams.distinct)) for model in self.models]
        return np.column_stack(entropies), ngrams.per_text

    def _calibrated(self, holdout: DataFrame) -> "LanguageIdentifier":
        """Calibrate the rejection thresholds and the temperature on the holdout set.

        Each threshold is the highest that rejects 98% of texts in other languages, raised if needed
        to reach 99.9% recall. A language with too few holdout texts has no threshold.
        """
        broadcast_model = holdout.sparkSession.sparkContext.broadcast(self)

        def score_batches(batches: Batches) -> Batches:
            for batch in batches:
                for chunk in slice_by_size(batch["text"], _SLICE_BYTES):
                    bits, lengths = broadcast_model.value._cross_entropies(
                        batch["text"][chunk].to_pylist()
                    )
                    yield pa.record_batch(
                        {
                            "language": batch["language"][chunk],
                            "length": lengths,
                            "bits": list(bits),
                        }
                    )

        scored = map_batches(
            holdout, score_batches, "language int, length long, bits array<double>"
        )
        scored = scored.filter("length > 0").toArrow()
        if not len(scored):
            return self
        labels = scored["language"].to_numpy()
        lengths = scored["length"].to_numpy()
        entropies = np.stack(scored["bits"].to_numpy())

        def compute_threshold(language: int) -> float:
            positives, negatives = (
                entropies[(labels == language) == target, language] for target in (1, 0)
            )
            if len(positives) < _MIN_CALIBRATION_TEXTS:
                return np.inf
            # With no negative examples, fall back to twice the median in-language cross-entropy.
            negatives = negatives if len(negatives) else [2 * np.median(positives)]
            fpr_threshold = np.quantile(negatives, _TARGET_FALSE_POSITIVE_RATE)
            return max(fpr_threshold, np.quantile(positives, _TARGET_RECALL))

        def log_loss(temperature: float) -> float:
            label_probs = _compute_posteriors(entropies, lengths, temperature)[
                np.arange(len(labels)), labels
            ]
            return -np.log(np.sort(label_probs) + 1e-6).mean()

        thresholds = np.array(
            [compute_threshold(language) for language in range(len(self.languages))]
        )
        return replace(
            self, limits=thresholds, temperature=min(_TEMPERATURES, key=log_loss)
        )


def _compute_posteriors(
    entropies: np.ndarray, lengths: np.ndarray, temperature: float
) -> np.ndarray:
    log_ratios = entropies.min(axis=1, keepdims=True) - entropies
    likelihoods = np.exp2(log_ratios * lengths[:, None] / temperature)
    return likelihoods / likelihoods.sum(axis=1, keepdims=True)


def _sample_by_language(
    labelled: DataFrame, rows_per_language: int
) -> tuple[list[str], DataFrame]:
    """Return the sorted languages and a stratified sample of (language, text, in_trial).

    ``language`` is an index into the sorted list, and ``in_trial`` marks the holdout set.
    """
    rows = labelled.select(F.col("lang").cast("string"), F.col("text").cast("string"))
    rows = rows.filter("lang IS NOT NULL")
    row_counts = dict(
        sorted(rows.groupBy("lang").count().limit(_MAX_LANGUAGES + 1).collect())
    )
    if len(row_counts) > _MAX_LANGUAGES:
        raise ValueError(f"lang has more than {_MAX_LANGUAGES} different values")
    language_id = (
        F.array_position(F.lit(list(row_counts)).cast("array<string>"), F.col("lang"))
        - 1
    )
    row_count = F.get(
        F.lit(list(row_counts.values())).cast("array<long>"), language_id.cast("int")
    )
    sampled_rows = rows.filter("text IS NOT NULL").filter(
        F.pmod(F.xxhash64("text"), row_count) < rows_per_language
    )
    sample = sampled_rows.select(
        language_id.cast("int").alias("language"),
        F.make_valid_utf8("text").alias("text"),
        (F.pmod(F.hash("text"), F.lit(_CALIBRATION_FOLDS)) == 0).alias("in_trial"),
    )
    return list(row_counts), materialize(sample.distinct(), "language-sample")


def _count_ngrams(sample: DataFrame, order: int) -> DataFrame:
    """Count n-grams per language, pre-aggregating each batch before the shuffle.

    Returns (language, ngram, everywhere, outside_trial): counts with and without the holdout set.
    """

    def count_per_batch(batches: Batches) -> Batches:
        for batch in batches:
            groups = pa.table(batch).group_by(
                ["language", "in_trial"], use_threads=False
            )
            groups = groups.aggregate([("text", "list")])
            for language, is_holdout, texts in zip(*groups.columns):
                for chunk in slice_by_size(texts.values, _SLICE_BYTES):
                    ngrams = Ngrams.of(texts.values[chunk].to_pylist(), order)
                    size = len(ngrams.distinct)
                    packed_ngrams = Ragged(
                        ngrams.distinct.ravel(), np.arange(size + 1) * order
                    )
                    yield pa.record_batch(
                        {
                            "language": pa.repeat(language, size),
                            "in_trial": pa.repeat(is_holdout, size),
                            "ngram": packed_ngrams.to_arrow(),
                            "n": ngrams.counts(),
                        }
                    )

    partial_counts = map_batches(
        sample, count_per_batch, "language int, in_trial boolean, ngram binary, n long"
    )
    return partial_counts.groupBy("language", "ngram").agg(
        F.sum("n").alias("everywhere"),
        F.sum(F.when(F.col("in_trial"), 0).otherwise(F.col("n"))).alias(
            "outside_trial"
        ),
    )
