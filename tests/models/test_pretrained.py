from types import SimpleNamespace

import pytest

from tonewatch.models.pretrained import ChunkedTextPipeline


class FakeSentimentPipeline:
    """Fake transformer that scores by the fraction of 'good' words, with a four-word limit."""

    tokenizer = SimpleNamespace(encode=str.split, model_max_length=4)

    def __call__(self, texts):
        assert all(len(text.split()) <= 4 for text in texts)
        scores = (text.split().count("good") / len(text.split()) for text in texts)
        return [
            [{"label": "UP", "score": score}, {"label": "DOWN", "score": 1 - score}]
            for score in scores
        ]


def test_text_within_max_length_keeps_model_score():
    assert ChunkedTextPipeline(FakeSentimentPipeline())("good a b c") == [
        {"label": "DOWN", "score": 0.75}
    ]


def test_long_text_score_is_averaged_across_chunks():
    long_result, short_result = ChunkedTextPipeline(FakeSentimentPipeline())(
        ["poor " * 10 + "good " * 30, "poor"]
    )
    assert long_result == {"label": "UP", "score": pytest.approx(0.75, abs=0.01)}
    assert short_result == {"label": "DOWN", "score": 1}
