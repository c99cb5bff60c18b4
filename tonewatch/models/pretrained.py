"""Pretrained English models. ``transformers`` and ``spacy`` are imported on workers only."""

from collections import Counter
from collections.abc import Sequence
from functools import partial
from typing import Any

from tonewatch.models.callables import PythonClassifier, PythonRecogniser

# Public identifiers of the default sentiment and entity models.
SENTIMENT_MODEL = "distilbert-base-uncased-finetuned-sst-2-english"
ENTITY_MODEL = "en_core_web_sm"


def transformer_classifier(
    model: str = SENTIMENT_MODEL, batch_size: int = 32
) -> PythonClassifier:
    """Create a classifier from a Hugging Face model ID or a directory readable by all workers."""
    return PythonClassifier(partial(load_transformer, model, batch_size), batch_size)


def spacy_recogniser(model: str = ENTITY_MODEL) -> PythonRecogniser:
    """Create a recogniser from a spaCy package name or a directory readable by all workers."""
    return PythonRecogniser(partial(load_spacy, model))


class ChunkedTextPipeline:
    """Wraps a pipeline that scores all labels to support texts over the model's token limit.

    Long texts are halved recursively until each chunk fits. Scores are then averaged, weighted by
    chunk length.
    """

    def __init__(self, pipeline: Any):
        self.pipeline = pipeline

    def __call__(self, texts: str | Sequence[str]) -> list[dict[str, Any]]:
        chunked_texts = [
            self._pieces(text)
            for text in ([texts] if isinstance(texts, str) else texts)
        ]
        results = iter(
            self.pipeline([chunk for chunks in chunked_texts for chunk in chunks])
        )
        predictions = []
        for chunks in chunked_texts:
            scores = Counter()
            total_length = max(1, sum(map(len, chunks)))
            for chunk in chunks:
                for result in next(results):
                    scores[result["label"]] += result["score"] * (
                        len(chunk) / total_length
                    )
            label = max(scores, key=scores.get)
            predictions.append({"label": label, "score": scores[label]})
        return predictions

    def _pieces(self, text: str) -> list[str]:
        tokenizer = self.pipeline.tokenizer
        if len(text) < 2 or len(tokenizer.encode(text)) <= tokenizer.model_max_length:
            return [text]
        space_index = text.rfind(" ", len(text) // 4 + 1, len(text) // 2 + 1)
        split_index = space_index if space_index > 0 else len(text) // 2
        return self._pieces(text[:split_index]) + self._pieces(text[split_index:])


def load_transformer(model: str, batch_size: int) -> ChunkedTextPipeline:
    import transformers

    return ChunkedTextPipeline(
        transformers.pipeline(
            "text-classification", model=model, batch_size=batch_size, top_k=None
        )
    )


def load_spacy(model: str) -> Any:
    import spacy

    return spacy.load(model)
