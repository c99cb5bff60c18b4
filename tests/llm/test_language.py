from collections import Counter

import numpy as np
import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    SYLLABLES,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tonewatch.llm.kneser_ney import KneserNey, Ngrams
from tonewatch.llm.language import LanguageIdentifier

LABELLED_SCHEMA = "text string, lang string"


def decode_ngrams(ngrams):
    return ["".join(map(chr, ngram)) for ngram in ngrams]


def reference_probability(counts, ngram):
    if not ngram:
        return 1 / 4096
    lower_order_prob = reference_probability(
        Counter(observed[1:] for observed in counts), ngram[1:]
    )
    context_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    if not context_counts:
        return lower_order_prob
    n1, n2 = (list(counts.values()).count(frequency) + 1 for frequency in (1, 2))
    discount = n1 / (n1 + 2 * n2)
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(context_counts) * lower_order_prob
    ) / sum(context_counts)


@pytest.fixture(scope="module")
def identifier():
    examples = [
        (generate_text(n, 40, lang), lang) for lang in ("aa", "bb") for n in range(150)
    ]
    invalid_examples = [
        (None, "aa"),
        ("", "bb"),
        (None, "zz"),
        (generate_text(0, 40, "cc"), None),
    ]
    return LanguageIdentifier.train(
        documents(examples + examples[:3] + invalid_examples, LABELLED_SCHEMA)
    )


def test_ngrams_do_not_cross_text_boundaries():
    ngrams = Ngrams.of(["Ab, 12 c", "", "?", "É"], 3)
    assert ngrams.per_text.tolist() == [5, 0, 0, 2]
    ordered_ngrams = decode_ngrams(ngrams.distinct[ngrams.occurrences])
    assert ordered_ngrams == ["  a", " ab", "ab ", "b c", " c ", "  é", " é "]


def test_probabilities_match_recursive_formula_and_sum_to_one():
    train_ngrams = Ngrams.of([generate_text(1, 60)], 3)
    query_ngrams = Ngrams.of([generate_text(2, 20), "unseen"], 3)
    model = KneserNey.estimate(train_ngrams.distinct, train_ngrams.counts())
    counts = Counter(
        dict(zip(decode_ngrams(train_ngrams.distinct), train_ngrams.counts().tolist()))
    )
    expected = [
        reference_probability(counts, ngram)
        for ngram in decode_ngrams(query_ngrams.distinct)
    ]
    assert 2 ** -model.bits(query_ngrams.distinct) == pytest.approx(expected, rel=1e-5)
    ka_trigrams = np.array(
        [[ord("k"), ord("a"), code_point] for code_point in range(4096)], np.uint32
    )
    assert np.sum(2 ** -model.bits(ka_trigrams)) == pytest.approx(1, rel=1e-5)


def test_identifies_unseen_texts_and_rejects_unknown_language(identifier):
    labels = list(SYLLABLES) * 30
    docs = documents(
        (n, generate_text(-n, 10 + n, lang)) for n, lang in enumerate(labels)
    )
    for row in identifier.identify(docs).collect():
        assert row.rejected == (labels[row.doc_id] == "cc")
        assert row.lang_pred in ("aa", "bb")
        assert row.rejected or (
            row.lang_pred == labels[row.doc_id] and 0.9 < row.score <= 1
        )


def test_prediction_uses_full_text(identifier):
    text = f"{generate_text(1, 300, 'aa')} {generate_text(2, 3000, 'bb')}"
    assert identifier.identify(documents([(1, text)])).first().lang_pred == "bb"


def test_classifies_every_edge_case_row(identifier):
    rows = [*make_edge_case_documents(), (7, "12 + 3 😀")]
    docs = documents(rows)
    rows_with_letters = rows[3:9]
    expected_predictions = {True: ("aa", 1.0, False), False: ("und", 0.0, True)}
    assert_same_rows(
        identifier.identify(docs).select("doc_id", "lang_pred", "score", "rejected"),
        [(row[0], *expected_predictions[row in rows_with_letters]) for row in rows],
    )
    accepted_df = identifier.drop_rejected(docs)
    assert accepted_df.columns == docs.columns
    assert_same_rows(accepted_df.select("doc_id", "text"), rows_with_letters)
    assert identifier.identify(documents([])).isEmpty()


def test_breaks_language_ties_alphabetically():
    tied_identifier = LanguageIdentifier.train(
        documents([(generate_text(1), "y"), (generate_text(1), "x")], LABELLED_SCHEMA)
    )
    prediction = tied_identifier.identify(documents([(1, generate_text(2))])).first()
    assert (prediction.lang_pred, prediction.score, prediction.rejected) == (
        "x",
        0.5,
        False,
    )


def test_untrained_identifier_rejects_only_texts_without_letters():
    untrained_identifier = LanguageIdentifier.train(documents([], LABELLED_SCHEMA))
    assert_same_rows(
        untrained_identifier.identify(documents([(1, "word"), (2, None)])),
        [(1, "und", 0.0, None, False), (2, "und", 0.0, None, True)],
    )
