"""Lexicon and gazetteer models that need no trained weights.

These are offline substitutes for the pretrained models, and their results differ. A list with at
most ``inline_limit`` entries is inlined into the expression to avoid a shuffle. Larger lists are
joined with the exploded words in batch mode and looked up on the workers in streaming mode.
"""

from collections.abc import Iterable, Sequence
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonewatch.functions.measures import NEGATIVE, POSITIVE
from tonewatch.functions.text import sql_in, sql_string, words
from tonewatch.models.callables import MENTIONS_TYPE
from tonewatch.models.per_text import TEXT_KEY, annotate_distinct_texts, recognise_spans
from tonewatch.models.streamed_lists import WordListMatcher, with_word_list_matches
from tonewatch.operators.skew import join_skewed

INLINE_LIMIT = 20_000
_MAX_INLINE_ENTRY_LENGTH = 200

_HIT_COLUMNS = {POSITIVE: "positive_hits", NEGATIVE: "negative_hits"}

# Letters and digits. Java lookbehind operates on full code points only if the pattern contains a
# literal character outside the Basic Multilingual Plane, hence the letter U+10000.
_ALPHANUMERIC = "[\\p{L}\\p{Nd}\U00010000]"


class LexiconClassifier:
    """Classifies sentiment by comparing counts of positive and negative lexicon matches."""

    def __init__(self, lexicon: DataFrame, inline_limit: int = INLINE_LIMIT):
        self._lexicon = lexicon.select("word", "polarity")
        self._inlined = _entries_by_class(self._lexicon, inline_limit)

    def classify(self, inputs: DataFrame) -> DataFrame:
        columns = dict.fromkeys([*inputs.columns, "sentiment", "confidence"])
        return self.explain(inputs).select(*columns)

    def explain(self, inputs: DataFrame) -> DataFrame:
        """Classify each text and include its ``positive_hits`` and ``negative_hits`` counts.

        Ties are labelled positive. Confidence is the majority class's smoothed share of the hits.
        """
        if self._inlined is not None:
            hits = self._hits_inline(inputs)
        elif inputs.isStreaming:
            hits = self._hits_on_workers(inputs)
        else:
            hits = annotate_distinct_texts(inputs, self._hits_by_join).fillna(
                0, list(_HIT_COLUMNS.values())
            )
        positive, negative = map(F.col, _HIT_COLUMNS.values())
        confidence = (F.greatest(positive, negative) + 1) / (positive + negative + 2)
        label = F.when(positive >= negative, POSITIVE).otherwise(NEGATIVE)
        return hits.withColumns(
            {"sentiment": label, "confidence": F.bround(confidence, 4)}
        )

    def _hits_inline(self, inputs: DataFrame) -> DataFrame:
        counts = {
            name: F.expr(
                f"size(filter(_words, _w -> {sql_in('_w', self._inlined.get(polarity, []))}))"
            )
            for polarity, name in _HIT_COLUMNS.items()
        }
        return (
            inputs.withColumn("_words", words("model_input"))
            .withColumns(counts)
            .drop("_words")
        )

    def _hits_on_workers(self, inputs: DataFrame) -> DataFrame:
        hits_type = pa.struct([(polarity, pa.int32()) for polarity in _HIT_COLUMNS])
        annotated = with_word_list_matches(
            inputs, self._lexicon, WordListMatcher.hits, "_hits", hits_type
        )
        counts = {
            name: F.nvl(F.col("_hits")[polarity], F.lit(0))
            for polarity, name in _HIT_COLUMNS.items()
        }
        return annotated.withColumns(counts).drop("_hits")

    def _hits_by_join(self, texts: DataFrame) -> DataFrame:
        occurrences = texts.select(
            TEXT_KEY, F.explode(words("model_input")).alias("word")
        )
        counts = (
            F.count_if(F.col("polarity") == polarity).cast("int").alias(name)
            for polarity, name in _HIT_COLUMNS.items()
        )
        return (
            join_skewed(occurrences, self._lexicon, ["word"])
            .groupBy(TEXT_KEY)
            .agg(*counts)
        )


class GazetteerRecogniser:
    """Finds leftmost-longest gazetteer matches that are not adjacent to a letter or digit."""

    def __init__(self, gazetteer: DataFrame, inline_limit: int = INLINE_LIMIT):
        self._gazetteer = gazetteer.select("name", "label").filter(F.col("name") != "")
        self._inlined = _entries_by_class(self._gazetteer, inline_limit)

    def recognise(self, inputs: DataFrame) -> DataFrame:
        if self._inlined is None and inputs.isStreaming:
            return with_word_list_matches(
                inputs,
                self._gazetteer,
                WordListMatcher.mentions,
                "entities",
                MENTIONS_TYPE,
            )
        if self._inlined is None:
            return recognise_spans(inputs, self._spans_by_join)
        names = sorted(name for entries in self._inlined.values() for name in entries)
        matches = F.regexp_extract_all("model_input", F.lit(_name_pattern(names)), 0)
        when_clauses = " ".join(
            f"WHEN {sql_in('_n', entries)} THEN {sql_string(label)}"
            for label, entries in self._inlined.items()
        )
        mention_sql = f"named_struct('text', _n, 'label', CASE WHEN false THEN '' {when_clauses} END)"
        entities = F.expr(f"transform(_names, _n -> {mention_sql})")
        return (
            inputs.withColumn("_names", matches)
            .withColumn("entities", entities)
            .drop("_names")
        )

    def _spans_by_join(self, texts: DataFrame) -> DataFrame:
        """Join token n-grams to the gazetteer; a token is a word or any other single character."""
        token_pattern = F.lit(f"(?s){_ALPHANUMERIC}+|.")
        name_length = F.array_size(F.regexp_extract_all("name", token_pattern, 0))
        (max_name_length,) = self._gazetteer.agg(F.max(name_length)).first()
        first = F.col("first")
        last = F.col("last")
        num_tokens = F.array_size("pieces")
        neighbours = F.concat_ws("", F.get("pieces", first - 2), F.get("pieces", last))
        text = F.array_join(F.slice("pieces", first, last - first + 1), "").alias(
            "text"
        )
        candidates = (
            texts.withColumn(
                "pieces", F.regexp_extract_all("model_input", token_pattern, 0)
            )
            .filter(F.col("model_input") != "")
            .withColumn("first", F.explode(F.sequence(F.lit(1), num_tokens)))
            .withColumn(
                "last",
                F.explode(
                    F.sequence(first, F.least(first + max_name_length - 1, num_tokens))
                ),
            )
            .filter(~neighbours.rlike(_ALPHANUMERIC))
            .select(TEXT_KEY, "first", "last", text)
        )
        matches = join_skewed(
            candidates, self._gazetteer.toDF("text", "label"), ["text"]
        )
        return matches.withColumn("rank", F.array(first, -last))


def _entries_by_class(word_list: DataFrame, limit: int) -> dict[str, list[str]] | None:
    """Group (entry, class) rows by class, or return None if too many or too long to inline."""
    rows = word_list.limit(limit + 1).collect()
    if len(rows) > limit or any(
        len(entry) > _MAX_INLINE_ENTRY_LENGTH for entry, _ in rows
    ):
        return None
    grouped: dict[str, list[str]] = {}
    for entry, entry_class in rows:
        grouped.setdefault(entry_class, []).append(entry)
    return grouped


def _name_pattern(sorted_names: Sequence[str]) -> str:
    """Build a regex for whole names. A first-character lookahead rejects most positions cheaply."""
    if not sorted_names:
        return "(?!)"
    first_chars = "".join(
        dict.fromkeys(_escape_regex_char(name[0]) for name in sorted_names)
    )
    return f"(?=[{first_chars}])(?<!{_ALPHANUMERIC}){_build_trie_pattern(sorted_names)}(?!{_ALPHANUMERIC})"


def _build_trie_pattern(sorted_names: Iterable[str]) -> str:
    """Build a regex that matches any of the names, trying longer ones first.

    Common prefixes are shared as in a trie, so matching does not slow down as the list grows.
    """
    branches = [
        (
            _escape_regex_char(first_char)
            + _build_trie_pattern(name[1:] for name in names)
            if first_char
            else ""
        )
        for first_char, names in groupby(sorted_names, key=lambda name: name[:1])
    ]
    return branches[0] if len(branches) == 1 else f"(?:{'|'.join(reversed(branches))})"


def _escape_regex_char(character: str) -> str:
    return character if character.isalnum() else f"\\x{{{ord(character):x}}}"
