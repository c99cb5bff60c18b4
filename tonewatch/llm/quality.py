"""Quality rules, evaluated as a cascade that short-circuits on a document's first failure.

Rules are ordered by profiling them on a sample. The order affects the evaluation cost and which
rule is reported when several fail, but never which documents are kept.
"""

import time
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewatch.llm.batches import map_records
from tonewatch.llm.rows import coalesce_empty
from tonewatch.session import ship_library

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_WHITESPACE_BYTES = b" \t\n\v\f\r"
_SYMBOLS = b"#*$%&|<>"
_UTF8_CONTINUATIONS = bytes(range(0x80, 0xC0))
_REPEAT_NGRAM_SIZE = 5
_MAX_RULES = 63


class TextMetrics:
    """Metrics for a single text, each computed lazily on first access."""

    def __init__(self, utf8: bytes) -> None:
        self.utf8 = utf8

    @cached_property
    def words(self) -> list[bytes]:
        """The text split on ASCII whitespace."""
        return self.utf8.split()

    @cached_property
    def lines(self) -> list[bytes]:
        """The non-blank lines."""
        return [line for line in self.utf8.split(b"\n") if line and not line.isspace()]

    @cached_property
    def characters(self) -> np.ndarray:
        return np.frombuffer(
            self.utf8.decode(errors="replace").encode("utf-32-le"), "<U1"
        )

    @property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        return len(self.utf8.translate(None, _WHITESPACE_BYTES + _UTF8_CONTINUATIONS))

    @cached_property
    def n_symbols(self) -> int:
        return len(self.utf8) - len(self.utf8.translate(None, _SYMBOLS))

    @cached_property
    def n_letters(self) -> int:
        return np.count_nonzero(np.strings.isalpha(self.characters))

    @cached_property
    def n_capitals(self) -> int:
        return np.count_nonzero(np.strings.isupper(self.characters))

    @cached_property
    def n_dup_lines(self) -> int:
        """The number of lines that duplicate an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_echoes(self) -> int:
        """The number of words that repeat the preceding word."""
        return sum(map(eq, self.words, self.words[1:]))

    @cached_property
    def n_repeat_words(self) -> int:
        """The number of words covered by any 5-gram that occurs more than once."""
        ngrams = list(
            zip(*(self.words[offset:] for offset in range(_REPEAT_NGRAM_SIZE)))
        )
        counts = Counter(ngrams)
        if len(counts) == len(ngrams):
            return 0
        starts = [start for start, ngram in enumerate(ngrams) if counts[ngram] > 1]
        return _REPEAT_NGRAM_SIZE + int(
            np.minimum(np.diff(starts), _REPEAT_NGRAM_SIZE).sum()
        )


@dataclass(frozen=True)
class QualityRule:
    name: str
    rejects: Callable[[TextMetrics], bool]


MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

STANDARD_RULES = (
    QualityRule(
        "too_few_words", lambda t: len(t.utf8.split(maxsplit=MIN_WORDS)) < MIN_WORDS
    ),
    QualityRule(
        "repeated_passages",
        lambda t: 100 * t.n_repeat_words > MAX_REPEATED_PERCENT * t.n_words,
    ),
    QualityRule("repeated_lines", lambda t: t.n_dup_lines > 0.5 * len(t.lines)),
    QualityRule("repeated_words", lambda t: t.n_echoes > 0.3 * t.n_words),
    QualityRule("many_symbols", lambda t: t.n_symbols > 0.03 * t.word_chars),
    QualityRule(
        "odd_word_lengths",
        lambda t: not 2 * t.n_words <= t.word_chars <= 15 * t.n_words,
    ),
    QualityRule("few_letters", lambda t: t.n_letters < 0.4 * t.word_chars),
    QualityRule("mostly_capitals", lambda t: t.n_capitals > 0.6 * t.n_letters),
)


@dataclass(frozen=True)
class Profile:
    """Rule costs and failure counts measured on a sample.

    ``costs`` holds each rule's CPU time in nanoseconds, measured in isolation. ``failures`` maps a
    bitmask of failed rules, one bit per rule, to its document count.
    """

    rules: Sequence[QualityRule]
    costs: Sequence[int]
    failures: dict[int, int]

    @classmethod
    def measure(
        cls,
        docs: DataFrame,
        rules: Sequence[QualityRule] = STANDARD_RULES,
        sample_rows: int = 1000,
    ) -> "Profile":
        """Profile every rule on about ``sample_rows`` texts sampled from the whole table."""
        if not 0 < len(rules) <= _MAX_RULES:
            raise ValueError(f"give 1 to {_MAX_RULES} rules")

        def profile_rules(records: Iterator[tuple]) -> Iterator[tuple]:
            for (utf8,) in records:
                failure_mask, costs = 0, []
                for bit, rule in enumerate(rules):
                    start_ns = time.thread_time_ns()
                    failure_mask |= bool(rule.rejects(TextMetrics(utf8))) << bit
                    costs.append(time.thread_time_ns() - start_ns)
                yield failure_mask, costs

        fraction = min(1.0, sample_rows / max(1, docs.count()))
        sample = docs.select(_text_as_utf8()).sample(fraction, seed=0)
        cost_sums = (F.sum(F.col("costs")[bit]) for bit in range(len(rules)))
        results = map_records(sample, profile_rules, "failed long, costs array<long>")
        stats = (
            results.groupBy("failed").agg(F.count("*"), F.array(*cost_sums)).collect()
        )
        costs = [
            sum(elapsed_ns[bit] for _, _, elapsed_ns in stats)
            for bit in range(len(rules))
        ]
        return cls(rules, costs, {mask: count for mask, count, _ in stats})

    def cascade(self) -> list[QualityRule]:
        """Order the rules greedily by rejections per unit cost.

        Only documents that pass the earlier rules are counted. Rules that reject no additional
        documents are ordered cheapest first.
        """
        pending, remaining_counts, ordered_rules = (
            list(range(len(self.rules))),
            self.failures,
            [],
        )

        def score_rule(bit: int) -> tuple[float, int]:
            rejected = sum(
                count for mask, count in remaining_counts.items() if mask >> bit & 1
            )
            return rejected / max(1, self.costs[bit]), -self.costs[bit]

        while pending:
            best = max(pending, key=score_rule)
            pending.remove(best)
            ordered_rules.append(self.rules[best])
            remaining_counts = {
                mask: count
                for mask, count in remaining_counts.items()
                if not mask >> best & 1
            }
        return ordered_rules


def evaluate_quality(
    docs: DataFrame, rules: Sequence[QualityRule], metric_names: Sequence[str] = ()
) -> DataFrame:
    """Return (doc_id, *metric_names, failed_rule, kept) for each (doc_id, text) row.

    ``metric_names`` lists the ``TextMetrics`` attributes to report for every document, pass or
    fail. Texts are evaluated in full. Null text is treated as empty, so it has too few words. Rows
    are evaluated independently, including duplicates and rows with a null id. Other columns are
    ignored, and empty input gives empty output.
    """
    results = docs.select(
        "doc_id", _verdict(docs, rules, metric_names).alias("verdict")
    )
    return results.select("doc_id", "verdict.*").withColumn(
        "kept", F.isnull("failed_rule")
    )


def drop_low_quality(docs: DataFrame, rules: Sequence[QualityRule]) -> DataFrame:
    """Filter to rows that pass ``evaluate_quality``, keeping all columns and avoiding a shuffle."""
    return docs.filter(_verdict(docs, rules, ())["failed_rule"].isNull())


def _text_as_utf8() -> Column:
    return coalesce_empty("text").cast("binary").alias("utf8")


def _verdict(
    docs: DataFrame, rules: Sequence[QualityRule], metric_names: Sequence[str]
) -> Column:
    ship_library(docs.sparkSession)
    result_type = pa.struct(
        [*((name, pa.int64()) for name in metric_names), ("failed_rule", pa.string())]
    )

    def evaluate_text(metrics: TextMetrics) -> tuple:
        failed_rule = next((rule.name for rule in rules if rule.rejects(metrics)), None)
        return *(getattr(metrics, name) for name in metric_names), failed_rule

    @F.arrow_udf(
        "".join(f"{name} long, " for name in metric_names) + "failed_rule string"
    )
    def evaluate_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [evaluate_text(TextMetrics(text.as_py())) for text in texts], result_type
        )

    return evaluate_batch(_text_as_utf8())
