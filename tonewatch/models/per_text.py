"""Helpers for models that explode texts into rows and aggregate the results per text."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewatch.operators.skew import join_skewed

TEXT_KEY = "_text_key"


def annotate_distinct_texts(
    inputs: DataFrame, annotate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run ``annotate`` on each distinct ``model_input`` and join the results back to all rows.

    ``annotate`` receives ``TEXT_KEY`` and ``model_input``, and must return at most one row per key.
    """
    keyed = inputs.withColumn(TEXT_KEY, F.unhex(F.sha2("model_input", 256)))
    results = annotate(keyed.select(TEXT_KEY, "model_input").distinct())
    result_columns = (name for name in results.columns if name != TEXT_KEY)
    return join_skewed(keyed.drop(*result_columns), results, [TEXT_KEY], "left").drop(
        TEXT_KEY
    )


def recognise_spans(
    inputs: DataFrame, find_spans: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Set ``entities`` from rows of (``TEXT_KEY``, rank, first, last, text, label).

    When spans overlap, the one with the lowest ``rank`` is kept.
    """

    def annotate(texts: DataFrame) -> DataFrame:
        spans = F.sort_array(
            F.collect_list(F.struct("rank", "first", "last", "text", "label"))
        )
        spans_by_text = find_spans(texts).groupBy(TEXT_KEY).agg(spans.alias("spans"))
        return spans_by_text.select(
            TEXT_KEY, _drop_overlapping_spans(F.col("spans")).alias("entities")
        )

    annotated = annotate_distinct_texts(inputs, annotate)
    return annotated.withColumn("entities", F.coalesce("entities", F.array()))


def _drop_overlapping_spans(ranked_spans: Column) -> Column:
    def append_if_disjoint(acc: Column, span: Column) -> Column:
        overlaps = F.exists(
            acc,
            lambda other: (other["first"] <= span["last"])
            & (span["first"] <= other["last"]),
        )
        return F.when(overlaps, acc).otherwise(F.concat(acc, F.array(span)))

    disjoint_spans = F.aggregate(
        ranked_spans, F.slice(ranked_spans, 1, 0), append_if_disjoint
    )
    sorted_spans = F.array_sort(
        disjoint_spans, lambda left, right: left["first"] - right["first"]
    )
    return F.transform(
        sorted_spans, lambda span: span.dropFields("rank", "first", "last")
    )
