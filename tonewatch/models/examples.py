"""Rule-based example model loaders for ``PythonClassifier`` and ``PythonRecogniser``.

Their outputs are simple, deterministic functions of the text, so a deployment's model integration
can be tested against exact results without model weights.
"""

import re
from collections.abc import Callable
from typing import NamedTuple

_LABEL_BY_LENGTH = ("PERSON", "ORG", "GPE", "LOC", "person")


class Span(NamedTuple):
    text: str
    label_: str


class Document(NamedTuple):
    ents: list[Span]


def load_brittle_classifier() -> Callable[[str], list[dict]]:
    """Return a classifier simulating each failure mode: exception, empty result, missing score."""

    def classify(text: str) -> list[dict]:
        if not text.isascii():
            raise ValueError("this model reads only ASCII")
        if "<" in text:
            return []
        if text.endswith("?"):
            return [{"label": "NEUTRAL"}]
        label = "NEGATIVE" if len(text) % 2 else "POSITIVE"
        return [{"label": label, "score": (512 + len(text)) / 1024}]

    return classify


def load_excitement_classifier() -> Callable[[str], list[dict]]:
    """Return a classifier that produces custom labels and multiple results per text."""

    def classify(text: str) -> list[dict]:
        label = "Excited" if "!" in text else "CALM"
        return [
            {"label": label, "score": len(text) / 512},
            {"label": "OTHER", "score": 1},
        ]

    return classify


def load_capitals_recogniser() -> Callable[[str], Document]:
    """Return a recogniser for capitalised words. The enricher filters out some of its labels."""
    capitalised_pattern = re.compile(r"(?<![A-Za-z])[A-Z][A-Za-z]*")

    def recognise(text: str) -> Document:
        names = capitalised_pattern.findall(text)
        return Document([Span(name, _LABEL_BY_LENGTH[len(name) % 5]) for name in names])

    return recognise
