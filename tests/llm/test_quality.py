import re
import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.comparing import assert_same_rows, get_physical_plan
from tests.llm.corpora import documents, make_edge_case_documents, generate_text
from tonewatch.llm.quality import (
    COUNT_COLUMNS,
    STANDARD_RULES,
    Profile,
    QualityRule,
    TextMetrics,
    drop_low_quality,
    evaluate_quality,
)

# Synthetic texts, each deliberately corrupted to fail the rule named by its key.
LOW_QUALITY_TEXTS = {
    "too_few_words": generate_text(1, 9),
    "repeated_passages": f"{generate_text(2, 20)} {generate_text(2, 20)}",
    "repeated_lines": "\n".join([generate_text(3), *["menu"] * 4]),
    "repeated_words": " ".join(f"{word} {word}" for word in generate_text(4).split()),
    "many_symbols": generate_text(5).replace(" ", " | "),
    "odd_word_lengths": " ".join(
        generate_text(n, 5).replace(" ", "") for n in range(12)
    ),
    "few_letters": " ".join(map(str, range(1000, 1040))),
    "mostly_capitals": generate_text(6).upper(),
}


def reference_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngram_starts = {}
    for start in range(len(words) - 4):
        ngram_starts.setdefault(" ".join(words[start : start + 5]), []).append(start)
    repeated_starts = [
        start for starts in ngram_starts.values() if len(starts) > 1 for start in starts
    ]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        sum(line in lines[:i] for i, line in enumerate(lines)),
        len({start + shift for start in repeated_starts for shift in range(5)}),
    )


@given(
    st.lists(
        st.sampled_from(["a ", "a ", "b ", "\n", "\r", "\v", "\xa0", "\x1c", "#", "😀"])
    )
)
def test_counts_match_reference_implementation(parts):
    text = "".join(parts) * 2
    assert tuple(
        getattr(TextMetrics(text.encode()), name) for name in COUNT_COLUMNS
    ) == reference_counts(text)


@pytest.mark.parametrize("name", LOW_QUALITY_TEXTS)
def test_low_quality_text_fails_only_expected_rule(name):
    metrics = TextMetrics(LOW_QUALITY_TEXTS[name].encode())
    assert [rule.name for rule in STANDARD_RULES if rule.rejects(metrics)] == [name]


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    rules = [
        QualityRule(name, bool) for name in ("costly", "cheap", "shadowed", "idle")
    ]
    failures = {0b0001: 60, 0b0110: 30, 0b0000: 10}
    cascade = Profile(rules, [100, 10, 12, 1], failures).cascade()
    assert [rule.name for rule in cascade] == ["cheap", "costly", "idle", "shadowed"]


def test_profiling_orders_slow_rule_last():
    def slow_predicate(metrics):
        deadline = time.thread_time() + 0.01
        while time.thread_time() < deadline:
            pass
        return metrics.n_words < 5

    rules = [
        QualityRule("slow", slow_predicate),
        QualityRule("fast", lambda metrics: metrics.n_words < 3),
    ]
    profile = Profile.measure(
        documents((n, generate_text(n, n)) for n in range(10)), rules
    )
    assert profile.failures == {0b11: 3, 0b01: 2, 0b00: 5}
    assert [rule.name for rule in profile.cascade()] == ["fast", "slow"]


def test_cascade_short_circuits_on_first_failure():
    cascade = [
        QualityRule("empty", lambda m: not m.words),
        QualityRule("divides", lambda m: 1 / m.n_words > 0.6),
    ]
    evaluated_df = evaluate_quality(documents([(1, ""), (2, "a"), (3, "a b")]), cascade)
    assert_same_rows(
        evaluated_df, [(1, "empty", False), (2, "divides", False), (3, None, True)]
    )
    assert get_physical_plan(evaluated_df).count("Arguments: [judge(") == 1


def test_evaluates_edge_cases_independently_of_rule_order():
    rows = [*make_edge_case_documents(), *enumerate(LOW_QUALITY_TEXTS.values(), 10)]
    valid_rows = rows[3:9]
    docs_df = documents(rows)
    assert_same_rows(
        evaluate_quality(docs_df, STANDARD_RULES, COUNT_COLUMNS).drop("failed_rule"),
        [(row[0], *reference_counts(row[1] or ""), row in valid_rows) for row in rows],
    )
    filtered_df = drop_low_quality(docs_df, STANDARD_RULES[::-1])
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(filtered_df.select("doc_id", "text"), valid_rows)


def test_empty_input_preserves_rule_order():
    cascade = Profile.measure(documents([])).cascade()
    assert cascade == list(STANDARD_RULES)
    assert evaluate_quality(documents([]), cascade).isEmpty()
