import math
import random

import pytest

from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import documents, generate_text
from tonewatch.llm.queries import URL_RULES
from tonewatch.llm.urls import (
    ALLOW,
    BLOCK,
    UrlClassifier,
    UrlRule,
    apply_rules,
    filter_urls,
    lexical_features,
)

PAGES = "page_id long, url string"
LABELLED = "url string, verdict string"


def labelled_url(seed):
    """Return a synthetic article URL labelled ALLOW (odd seed) or tracking URL labelled BLOCK."""
    rng = random.Random(seed)
    words = generate_text(seed, 4).split()
    host = f"{words[0]}.{rng.choice(['example', 'test'])}"
    if seed % 2:
        return f"https://{host}/{'-'.join(words[: rng.randint(1, 4)])}/{seed}", ALLOW
    query_string = "&".join(
        f"{word}={rng.getrandbits(30)}" for word in words[: rng.randint(0, 3)]
    )
    return f"https://{host}/{rng.getrandbits(64):x}?{query_string}", BLOCK


@pytest.fixture(scope="module")
def classifier():
    examples = [
        *map(labelled_url, range(300)),
        (None, BLOCK),
        ("https://a.test/", None),
    ]
    return UrlClassifier.train(
        documents(examples, LABELLED), sample_rows=200, trees=3, depth=2
    )


def test_longest_matching_rule_takes_precedence():
    cases = {
        "https://A.Example.NET/en/x?q=/de/#f": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            ALLOW,
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", BLOCK),
        "x://net/\n": ("net", "/\n", "net/", BLOCK),
        "http://example.net?/en/": ("example.net", "", None, None),
        "http://magnet/": ("magnet", "/", None, None),
        "http://Ü.org:80/fr/?to=http://a.net/": ("Ü.org:80", "/fr/", None, None),
        "example.com/de/": ("", "", None, None),
        "": ("", "", None, None),
        None: ("", "", None, None),
    }
    rule_matches_df = apply_rules(
        documents(enumerate(cases), PAGES), URL_RULES
    ).orderBy("page_id")
    assert collect_rows(
        rule_matches_df.select("host", "path", "rule", "verdict")
    ) == list(cases.values())


def test_block_rule_takes_precedence_on_equal_length():
    rules = [UrlRule(ALLOW, "a.test", "/"), UrlRule(BLOCK, "test", "/b/")]
    assert (
        apply_rules(documents([(1, "x://a.test/b/")], PAGES), rules).first().verdict
        == BLOCK
    )


def test_extracts_lexical_features():
    parsed_df = apply_rules(
        documents([(1, "x://ab-1.ab-1/c/%2F/?d=3&e#f&g")], PAGES), []
    )
    features = parsed_df.select(
        *(column.alias(name) for name, column in lexical_features().items())
    ).first()
    expected = {
        "length": 30,
        "host_depth": 2,
        "path_depth": 2,
        "parameters": 2,
        "escapes": 1,
    }
    assert expected.items() <= features.asDict().items()
    assert (features.digit_ratio, features.numeric_parameters) == (4 / 30, 1)
    assert features.host_entropy == pytest.approx(math.log2(9) - 8 / 9)


def test_classifier_generalises_to_unseen_urls(classifier):
    urls, verdicts = zip(*map(labelled_url, range(1000, 1200)))
    predictions = filter_urls(
        documents(enumerate(urls), PAGES), [], classifier
    ).collect()
    assert sum(
        row.verdict == verdicts[row.page_id] for row in predictions
    ) >= 0.95 * len(urls)


def test_domain_statistics_do_not_leak_labels():
    def make_unique_domain_example(seed):
        url, verdict = labelled_url(seed)
        return url.replace("://", f"://site{seed:04}-"), verdict

    examples = [
        (url, {ALLOW: BLOCK, BLOCK: ALLOW}[verdict] if seed % 7 == 0 else verdict)
        for seed, (url, verdict) in enumerate(
            map(make_unique_domain_example, range(300))
        )
    ]
    noisy_classifier = UrlClassifier.train(
        documents(examples, LABELLED), trees=3, depth=2
    )
    urls, verdicts = zip(*map(make_unique_domain_example, range(1000, 1200)))
    predictions = filter_urls(
        documents(enumerate(urls), PAGES), [], noisy_classifier
    ).collect()
    assert sum(
        row.verdict == verdicts[row.page_id] for row in predictions
    ) >= 0.9 * len(urls)


def test_rules_override_classifier_and_edge_cases_get_verdicts(classifier):
    tracking_url, _ = labelled_url(2)
    rows = [
        (1, tracking_url),
        (1, tracking_url),
        (None, None),
        (3, ""),
        (4, "x://" + "é1/" * 50_000),
    ]
    rules = [UrlRule(ALLOW, "example"), UrlRule(ALLOW, "test")]
    predictions = filter_urls(documents(rows, PAGES), rules, classifier).collect()
    assert_same_rows([row[:1] for row in predictions], [row[:1] for row in rows])
    assert all(
        row.verdict in (ALLOW, BLOCK) and 0 <= row.block_score <= 1
        for row in predictions
    )
    overridden = {
        (row.verdict, row.block_score > 0.5) for row in predictions if row.page_id == 1
    }
    assert overridden == {(ALLOW, True)}
    assert filter_urls(documents([], PAGES), rules, classifier).isEmpty()


@pytest.mark.parametrize(
    ("examples", "verdict"), [([], ALLOW), ([("x://a/", BLOCK)], BLOCK)]
)
def test_empty_or_single_class_training_data_gives_constant_verdict(examples, verdict):
    constant_classifier = UrlClassifier.train(documents(examples, LABELLED))
    assert (
        filter_urls(documents([(1, "x://b/")], PAGES), [], constant_classifier)
        .first()
        .verdict
        == verdict
    )
