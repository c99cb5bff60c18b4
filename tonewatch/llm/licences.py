"""Licence scanning in Spark SQL: TF-IDF template matching, then directory-based inheritance.

A term's weight is the square root of its count times its IDF across the templates.
Out-of-vocabulary (OOV) terms get the maximum IDF, so unrelated words lower the cosine similarity.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tonewatch.llm.licence_templates import ALL_RIGHTS_RESERVED, standard_templates
from tonewatch.llm.rows import coalesce_empty, row_key, text_digest
from tonewatch.sources.scratch import materialize

UNRECOGNISED = "NOASSERTION"

_LICENCE_FILE_PATTERN = (
    r"(?i)(^|/)((un)?licen[sc]e|copying)([-_][^/.]*)?(\.(txt|md|rst|lesser))?$"
)
# A word, or a version number with any trailing ".0" ignored.
_TERM_PATTERN = r"(\p{L}+|\d+(?:\.[1-9]\d*)?)(?:\.0\b)?"
# A line without a letter or digit, such as a bare comment marker between a header's paragraphs.
_PARAGRAPH_BREAK_PATTERN = r"\n[^\p{L}\p{N}\n]*+\n"
# The full stop in "v. 2.0" is not a sentence boundary. One-line banners split on pipes or dashes.
_SENTENCE_BREAK_PATTERN = r"""[.!?;](?<!\bv\.)["')\]]*+\s|[|。]| [-–—] """
# The grant in the BSD licences spans this many paragraphs.
_PARAGRAPHS_PER_GRANT = 4
_MAX_TEMPLATE_CHARS = 10_000_000
# Placeholder for out-of-vocabulary terms.
_UNKNOWN = ""


@dataclass(frozen=True)
class LicenceScanner:
    """Matches files to (licence, text) ``templates`` with cosine similarity >= ``threshold``."""

    templates: Sequence[tuple[str, str]] = field(default_factory=standard_templates)
    threshold: float = 0.7

    def __post_init__(self) -> None:
        if not 0 < sum(len(text) for _, text in self.templates) <= _MAX_TEMPLATE_CHARS:
            raise ValueError(
                f"give templates of at most {_MAX_TEMPLATE_CHARS} characters"
            )

    def scan(self, files: DataFrame) -> DataFrame:
        """Return (doc_id, path, licence, origin, similarity, evidence) per (doc_id, path, text).

        Every sentence, line and window of up to four paragraphs is scored, so a header is detected
        anywhere in the file. Verbatim templates also match regardless of the surrounding text. The
        longest match is selected, except that any grant takes precedence over "all rights
        reserved". Ties are broken alphabetically by licence.

        ``origin`` is ``own``, ``inherited`` (from the nearest enclosing directory with a licence
        file) or ``none``; ``evidence`` is the path of the file the licence came from. An unmatched
        licence file is ``NOASSERTION``, which is inherited too and overrides any ancestor's licence.

        A null or empty text has no match, and a null path inherits nothing. Duplicate rows and rows
        with a null id are preserved. Other columns are ignored, and empty input gives empty output.
        """
        files = files.select(
            "doc_id",
            "path",
            row_key(F.col("path"), text_digest("text")).alias("key"),
            _directory_segments(F.col("path")).alias("directory"),
            coalesce_empty("path").rlike(_LICENCE_FILE_PATTERN).alias("governs"),
            coalesce_empty("text").alias("text"),
        )
        matches = materialize(self._best_matches(files), "licence-matches")
        file_matches = files.drop("text").join(matches, "key", "left").drop("key")
        own_licence = F.nvl("licence", F.when(F.col("governs"), F.lit(UNRECOGNISED)))
        return _with_inherited_licences(
            materialize(file_matches.withColumn("licence", own_licence), "files")
        )

    def _best_matches(self, files: DataFrame) -> DataFrame:
        """Return (key, rank, licence, similarity) for each file's best (lowest rank) match, if any."""
        weights = self._template_weights(files.sparkSession)
        term_idfs = weights.select("term", "rarity").distinct()
        vocabulary = [term for term, _ in term_idfs.collect()]
        known_terms = F.array_remove("terms", _UNKNOWN)
        passages = _passages(
            files, vocabulary, self._wordings(files.sparkSession)
        ).select(
            "key",
            "paragraph",
            "part",
            F.size("terms").alias("size"),
            known_terms.alias("known"),
        )
        # OOV terms have the highest weight, so the in-vocabulary fraction bounds the squared cosine.
        is_candidate = F.size("known") >= self.threshold**2 * F.col("size")
        terms = passages.select(
            *("key", "paragraph", "part"),
            (F.col("size") - F.size("known")).alias("unknown"),
            F.posexplode(F.when(is_candidate, F.col("known"))).alias("at", "term"),
        )
        passage_keys = ["key", "paragraph", "part"]
        counts = terms.distinct().groupBy(*passage_keys, "unknown", "term").count()
        counts_with_idf = counts.join(F.broadcast(term_idfs), "term")
        sum_squares = F.sum(F.col("count") * F.col("rarity") ** 2).over(
            Window.partitionBy(*passage_keys)
        )
        norm = F.sqrt(sum_squares + F.col("unknown") * self._rarity(F.lit(0)) ** 2)
        normalised = counts_with_idf.select(
            *passage_keys, "term", (_tfidf_weight() / norm).alias("share")
        )

        term_matches = normalised.join(F.broadcast(weights), "term")
        pairs = term_matches.groupBy(*passage_keys, "template", "licence", "norm")
        cosine = F.round(F.sum(F.col("share") * F.col("weight") / F.col("norm")), 6)
        matches = pairs.agg(cosine.alias("similarity")).filter(
            F.col("similarity") >= self.threshold
        )
        best_per_passage = matches.groupBy(*passage_keys).agg(
            F.min(
                F.struct(-F.col("similarity"), "licence", "similarity", "norm")
            ).alias("best")
        )
        best_per_passage = best_per_passage.select(
            "key", "best.licence", "best.similarity", "best.norm"
        )
        rank = F.when(
            F.col("licence") != ALL_RIGHTS_RESERVED,
            -F.col("similarity") * F.col("norm"),
        )
        ranked = best_per_passage.withColumn("rank", F.round(rank.otherwise(0), 6))
        best = F.min(F.struct("rank", "licence", "similarity")).alias("best")
        return ranked.groupBy("key").agg(best).select("key", "best.*")

    def _template_weights(self, spark: SparkSession) -> DataFrame:
        """Compute template TF-IDF weights as (template, licence, term, rarity, weight, norm)."""
        licences, texts = (F.lit(list(column)) for column in zip(*self.templates))
        exploded = F.posexplode(
            F.arrays_zip(licences.alias("licence"), texts.alias("text"))
        )
        terms = spark.range(1, numPartitions=1).select(
            exploded.alias("template", "one")
        )
        terms = terms.select(
            "template",
            "one.licence",
            F.explode(_extract_terms(F.lower("one.text"))).alias("term"),
        )
        counts = terms.groupBy("template", "licence", "term").count()
        doc_freq = F.count("*").over(Window.partitionBy("term"))
        weights = counts.withColumn("rarity", self._rarity(doc_freq)).withColumn(
            "weight", _tfidf_weight()
        )
        norm = F.sqrt(F.sum(F.col("weight") ** 2).over(Window.partitionBy("template")))
        return materialize(
            weights.withColumn("norm", norm).drop("count"), "licence-templates"
        )

    def _wordings(self, spark: SparkSession) -> Column:
        """Return the tokenised templates as one constant so Spark does not rebuild it per row."""
        texts = F.lit([text for _, text in self.templates])
        json_expr = F.to_json(
            F.transform(texts, lambda text: _extract_terms(F.lower(text)))
        )
        (terms_json,) = spark.range(1, numPartitions=1).select(json_expr).first()
        return F.parse_json(F.lit(terms_json)).cast("array<array<string>>")

    def _rarity(self, doc_freq: Column) -> Column:
        return 1 + math.log(1 + len(self.templates)) - F.log(1 + doc_freq)


def _tfidf_weight() -> Column:
    return F.sqrt("count") * F.col("rarity")


def _extract_terms(lowercase_text: Column) -> Column:
    normalised = F.replace(lowercase_text, F.lit("licenc"), F.lit("licens"))
    return F.regexp_extract_all(normalised, F.lit(_TERM_PATTERN))


def _join_and_pad_terms(terms: Column) -> Column:
    return F.concat(F.lit(" "), F.array_join(terms, " "), F.lit(" "))


def _split_sentences(paragraph: Column) -> Column:
    """Split a paragraph into sentences, excluding those that are whole lines.

    A line break may either wrap a sentence or end it, so both splits are included.
    """
    sentences = F.split(paragraph, _SENTENCE_BREAK_PATTERN)
    sentence_lines = F.flatten(
        F.transform(sentences, lambda sentence: F.split(sentence, "\n"))
    )
    return F.array_except(F.concat(sentences, sentence_lines), F.split(paragraph, "\n"))


def _passages(files: DataFrame, vocabulary: list[str], templates: Column) -> DataFrame:
    """Return (key, paragraph, part, terms) for each sentence, line and paragraph window.

    Tokenised ``templates`` found verbatim in a file are appended as parts of an extra paragraph.
    """

    def tokenise(text: Column) -> Column:
        return F.transform(
            _extract_terms(text),
            lambda term: F.when(term.isin(vocabulary), term).otherwise(_UNKNOWN),
        )

    def build_passages(lines: Column, index: Column) -> Column:
        max_length = F.least(F.lit(_PARAGRAPHS_PER_GRANT), F.size("paragraphs") - index)
        windows = F.transform(
            F.sequence(F.lit(1), max_length),
            lambda length: F.flatten(
                F.flatten(F.slice("paragraphs", index + 1, length))
            ),
        )
        # Skip single-word fragments to avoid false positives: German sentences often end in "mit".
        sentences = F.transform(_split_sentences(F.get("texts", index)), tokenise)
        return F.concat(
            F.filter(sentences, lambda sentence: F.size(sentence) > 1), lines, windows
        )

    def appears_verbatim(template: Column) -> Column:
        has_all_terms = F.forall(
            template, lambda term: F.array_contains("present", term)
        )
        return has_all_terms & F.col("spaced").contains(_join_and_pad_terms(template))

    texts = F.filter(
        F.split(F.lower("text"), _PARAGRAPH_BREAK_PATTERN),
        lambda text: text.rlike(_TERM_PATTERN),
    )
    terms_by_line = F.transform(
        "texts", lambda text: F.transform(F.split(text, "\n"), tokenise)
    )
    tokenised = files.select("key", texts.alias("texts")).withColumn(
        "paragraphs", terms_by_line
    )
    all_terms = F.flatten(F.flatten("paragraphs"))
    tokenised = tokenised.withColumns(
        {
            "present": F.array_distinct(all_terms),
            "spaced": _join_and_pad_terms(all_terms),
        }
    )
    parts = F.concat(
        F.transform("paragraphs", build_passages),
        F.array(F.filter(templates, appears_verbatim)),
    )
    exploded = tokenised.select("key", F.posexplode(parts).alias("paragraph", "parts"))
    return exploded.select(
        "key", "paragraph", F.posexplode("parts").alias("part", "terms")
    )


def _directory_segments(path: Column) -> Column:
    """Return the directory segments of a file path, or an empty array for a top-level file."""
    segments = F.split(F.regexp_replace(path, r"[^/]*+\z", ""), "/")
    return F.filter(segments, lambda segment: ~segment.isin("", "."))


def _with_inherited_licences(files: DataFrame) -> DataFrame:
    """Fill in missing licences from the nearest enclosing directory with a licence file.

    Ancestors are resolved once per directory rather than once per file.
    """
    licence_info = F.struct("licence", "similarity", F.col("path").alias("evidence"))
    best_licence = F.min(
        F.struct(F.isnull("rank"), "rank", licence_info.alias("decision"))
    )["decision"]
    licences_by_dir = files.filter("governs").groupBy(
        F.col("directory").alias("ancestor")
    )
    depth = F.explode(F.sequence(F.lit(0), F.size("directory")))
    ancestors = files.select("directory").distinct().withColumn("depth", depth)
    ancestors = ancestors.withColumn("ancestor", F.slice("directory", 1, "depth"))
    candidates = ancestors.join(
        materialize(licences_by_dir.agg(best_licence.alias("above")), "governed"),
        "ancestor",
    )
    nearest = candidates.groupBy("directory").agg(
        F.max_by("above", "depth").alias("above")
    )

    has_own_licence = F.isnotnull("licence")
    origin = (
        F.when(has_own_licence, "own")
        .when(F.isnotnull("above"), "inherited")
        .otherwise("none")
    )
    resolved = files.join(
        materialize(nearest, "directories"), "directory", "left"
    ).select(
        "doc_id",
        "path",
        origin.alias("origin"),
        F.when(has_own_licence, licence_info).otherwise(F.col("above")).alias("by"),
    )
    return resolved.select(
        "doc_id", "path", "by.licence", "origin", "by.similarity", "by.evidence"
    )
