"""Run user-supplied Python models on the executors in Arrow batches.

The caller passes a model loader function. Only the loader is sent to the cluster, and each worker
process calls it once, lazily, on first use. A loading error fails the job. Texts are deduplicated
within each batch before inference.
"""

import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import lru_cache
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tonewatch.functions.measures import UNKNOWN
from tonewatch.session import ship_library

_PREDICTION_TYPE = pa.struct([("sentiment", pa.string()), ("confidence", pa.float64())])
MENTIONS_TYPE = pa.list_(pa.struct([("text", pa.string()), ("label", pa.string())]))
_FALLBACK_PREDICTION = (UNKNOWN, 0.0)


@dataclass(frozen=True)
class _ModelHandle:
    """A model loader with a cache key that stays the same when serialized to workers."""

    load: Callable[[], Any] = field(compare=False)
    name: str = field(default_factory=lambda: uuid.uuid4().hex)


@lru_cache(maxsize=4)
def _load_model(handle: _ModelHandle) -> Any:
    return handle.load()


class PythonClassifier:
    """A sentiment model called as ``model(text) -> [{"label": ..., "score": ...}, ...]``.

    Only the first result is used. If the model raises or returns no result, that text is labelled
    unknown and other texts are unaffected. With a ``batch_size``, the model is called with lists
    of texts and must return one result per text; a failed batch is retried one text at a time.
    """

    def __init__(self, load: Callable[[], Callable], batch_size: int | None = None):
        self._handle = _ModelHandle(load)
        self._batch_size = batch_size

    def classify(self, df: DataFrame) -> DataFrame:
        predictions_df = with_model_results(
            df, "_verdict", self._verdicts, _PREDICTION_TYPE
        )
        fields = {name: F.col("_verdict")[name] for name in _PREDICTION_TYPE.names}
        return predictions_df.withColumns(fields).drop("_verdict")

    def _verdicts(self, texts: Sequence[str]) -> list[tuple[str, float]]:
        model = _load_model(self._handle)
        if self._batch_size is None:
            return [_classify_text(model, text) for text in texts]
        starts = range(0, len(texts), self._batch_size)
        batches = (texts[start : start + self._batch_size] for start in starts)
        return [
            prediction
            for batch in batches
            for prediction in _classify_batch(model, batch)
        ]


class PythonRecogniser:
    """An entity model called as ``model(text).ents``, giving spans with ``text`` and ``label_``.

    Batches are passed to the model's ``pipe`` method if it has one. An error fails the job unless
    ``tolerate_errors`` is set, in which case texts are processed individually and a failed text
    yields no entities.
    """

    def __init__(self, load: Callable[[], Callable], tolerate_errors: bool = False):
        self._handle = _ModelHandle(load)
        self._tolerate_errors = tolerate_errors

    def recognise(self, df: DataFrame) -> DataFrame:
        return with_model_results(df, "entities", self._mentions, MENTIONS_TYPE)

    def _mentions(self, texts: Sequence[str]) -> list[list[tuple[str, str]]]:
        model = _load_model(self._handle)
        if self._tolerate_errors:
            documents = (_parse_or_none(model, text) for text in texts)
        else:
            documents = (
                model.pipe(texts) if hasattr(model, "pipe") else map(model, texts)
            )
        spans_per_text = (getattr(document, "ents", ()) for document in documents)
        return [
            [(span.text, span.label_) for span in spans] for spans in spans_per_text
        ]


def with_model_results(
    df: DataFrame,
    output_col: str,
    predict: Callable[[Sequence[str]], list],
    return_type: pa.DataType,
) -> DataFrame:
    """Apply ``predict`` to ``model_input`` on the executors and add the result as ``output_col``."""

    @F.arrow_udf(from_arrow_type(return_type))
    def run_model(texts: pa.Array) -> pa.Array:
        dict_array = texts.dictionary_encode()
        return pa.array(predict(dict_array.dictionary.to_pylist()), return_type).take(
            dict_array.indices
        )

    ship_library(df.sparkSession)
    # Mark the UDF nondeterministic so a downstream filter on its result does not rerun the model.
    return df.withColumn(output_col, run_model.asNondeterministic()("model_input"))


def _verdict(result: Mapping[str, Any]) -> tuple[str, float]:
    return result["label"].lower(), round(float(result.get("score", 0)), 4)


def _classify_text(model: Callable, text: str) -> tuple[str, float]:
    try:
        first_result, *_ = model(text)
        return _verdict(first_result)
    except Exception:
        return _FALLBACK_PREDICTION


def _classify_batch(model: Callable, texts: Sequence[str]) -> list[tuple[str, float]]:
    try:
        return [_verdict(result) for _, result in zip(texts, model(texts), strict=True)]
    except Exception:
        return [_classify_text(model, text) for text in texts]


def _parse_or_none(model: Callable, text: str) -> Any:
    try:
        return model(text)
    except Exception:
        return None
