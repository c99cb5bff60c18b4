"""Rule-based URL filtering, with a gradient-boosted tree fallback for URLs that match no rule."""

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewatch.llm.rows import coalesce_empty
from tonewatch.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# Top-level domain (last host label), domain (last two host labels) and path extension.
_SUFFIX_PATTERNS = {
    "top_level": ("host", r"(?:^|\.)([^.:]*+)(?::\d*+)?\z"),
    "domain": ("host", r"(?:^|[.@])([^.@]*+\.[^.:]*+)(?::\d*+)?\z"),
    "extension": ("path", r"\.([^./]*+)\z"),
}
# Pseudo-count that smooths each suffix's block rate towards the overall rate.
_SMOOTHING = 10
_FOLDS = 5
_ROWS_PER_TRAINING_TASK = 50_000


@dataclass(frozen=True)
class UrlRule:
    """A rule matching URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a rule must {ALLOW} or {BLOCK}, not {self.verdict}")

    @property
    def name(self) -> str:
        return self.host + self.path


def extract_host(url: Column) -> Column:
    """Extract the text between the first ``://`` and the path, query or fragment; lowercase A-Z."""
    host = F.regexp_extract(url, "://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def apply_rules(pages_df: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Match URLs against the rules and return (page_id, url, host, path, rule, verdict).

    The longest matching rule takes precedence, with ties resolved in favour of block rules.
    ``rule`` and ``verdict`` are null if no rule matches.
    """
    host, path = F.col("host"), F.col("path")
    rule_matches = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.lit([rule.name, rule.verdict]),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK)
        )
    ]
    best_match = F.coalesce(*rule_matches, F.lit(None).cast("array<string>"))
    return _parse_urls(pages_df, "page_id").withColumns(
        {"rule": best_match[0], "verdict": best_match[1]}
    )


@dataclass(frozen=True)
class UrlClassifier:
    """A gradient-boosted tree model with lookup tables of URL counts and block rates per suffix."""

    suffixes: dict[str, DataFrame]
    block_rate: float
    trees: GBTClassificationModel | None = None

    @classmethod
    def train(
        cls,
        labelled_df: DataFrame,
        sample_rows: int = 200_000,
        trees: int = 12,
        depth: int = 4,
    ) -> "UrlClassifier":
        """Train on (url, verdict) rows, ignoring those with a null verdict.

        Suffix statistics use all labelled rows. The model is fitted on a hash-based sample of
        about ``sample_rows`` distinct rows, using out-of-fold statistics to avoid target leakage:
        a rare domain's block rate would reveal its label, and the model would learn nothing else.

        Unless both classes are present, no model is fitted and every URL is scored with the
        overall block rate, which is 0 if there are no examples.
        """
        is_blocked = (F.col("verdict") == BLOCK).cast("double").alias("label")
        examples_df = _parse_urls(labelled_df.filter("verdict IS NOT NULL"), is_blocked)
        num_rows, block_rate = examples_df.agg(
            F.count("*"), F.nvl(F.avg("label"), F.lit(0.0))
        ).first()
        stats_df = _compute_suffix_stats(examples_df, block_rate)
        suffix_stats = {
            kind: stats_df.filter(F.col("kind") == kind)
            .drop("kind")
            .toDF(kind, f"{kind}_seen")
            for kind in _SUFFIX_PATTERNS
        }
        baseline = cls(suffix_stats, block_rate)
        if block_rate in (0, 1):
            return baseline

        sample_df = examples_df.filter(
            F.pmod(F.xxhash64("url"), F.lit(num_rows)) < sample_rows
        ).distinct()
        num_partitions = min(num_rows, sample_rows) // _ROWS_PER_TRAINING_TASK + 1
        train_df = materialize(
            baseline._with_features(sample_df, without=_assign_fold()), "url-examples"
        )
        # Sort the rows so that training is deterministic.
        train_df = train_df.coalesce(num_partitions).sortWithinPartitions(
            "url", "label"
        )
        model = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, seed=0).fit(
            train_df
        )
        return cls(suffix_stats, block_rate, model)

    def score(self, parsed_df: DataFrame) -> DataFrame:
        """Add a ``block_score`` between 0 and 1 to the output of ``apply_rules``."""
        if self.trees is None:
            return parsed_df.withColumn("block_score", F.lit(self.block_rate))
        scored_df = self.trees.transform(
            self._with_features(parsed_df, without=F.lit(0))
        )
        score = vector_to_array(F.col("probability"))[1]
        return scored_df.select(*parsed_df.columns, score.alias("block_score"))

    def _with_features(self, parsed_df: DataFrame, without: Column) -> DataFrame:
        df = parsed_df
        features = list(lexical_features().values())
        for kind, stats_df in self.suffixes.items():
            df = df.withColumn(kind, _extract_suffix(kind)).join(stats_df, kind, "left")
            out_of_fold_stats = F.get(f"{kind}_seen", without)
            features.append(F.log1p(F.nvl(out_of_fold_stats["urls"], F.lit(0))))
            features.append(F.nvl(out_of_fold_stats["rate"], F.lit(self.block_rate)))
        vector = array_to_vector(
            F.array(*(feature.cast("double") for feature in features))
        )
        return df.select(*parsed_df.columns, vector.alias("features"))


def filter_urls(
    pages_df: DataFrame,
    rules: Sequence[UrlRule],
    classifier: UrlClassifier,
    threshold: float = 0.5,
) -> DataFrame:
    """Return (page_id, host, path, rule, verdict, block_score) for each (page_id, url) row.

    If no rule matches, a URL is blocked when its score exceeds ``threshold``. A URL that is null
    or lacks ``://`` has an empty host and path, and URLs are never truncated. Each row is
    classified independently, including duplicates and rows with a null id. Other columns are
    ignored, and empty input produces empty output.
    """
    scored_df = classifier.score(apply_rules(pages_df, rules))
    predicted_verdict = F.when(F.col("block_score") > threshold, BLOCK).otherwise(ALLOW)
    verdict = F.nvl("verdict", predicted_verdict).alias("verdict")
    return scored_df.select("page_id", "host", "path", "rule", verdict, "block_score")


def lexical_features() -> dict[str, Column]:
    """Return numeric feature expressions over the url, host and path columns."""
    query = F.regexp_extract("url", r"^[^?#]*+\?([^#]*)", 1)

    def count_matches(column: Column | str, pattern: str) -> Column:
        return F.regexp_count(column, F.lit(pattern))

    def digit_ratio(column: str) -> Column:
        return count_matches(column, "[0-9]") / F.greatest(F.length(column), F.lit(1))

    return {
        "length": F.length("url"),
        "host_length": F.length("host"),
        "path_length": F.length("path"),
        "query_length": F.length(query),
        "host_depth": count_matches("host", "[^.]+"),
        "path_depth": count_matches("path", "[^/]+"),
        "digit_ratio": digit_ratio("url"),
        "host_digit_ratio": digit_ratio("host"),
        "host_hyphens": count_matches("host", "-"),
        "escapes": count_matches("url", r"%\p{XDigit}{2}"),
        "entropy": _entropy("url"),
        "host_entropy": _entropy("host"),
        "parameters": count_matches(query, "[^&]+"),
        "numeric_parameters": count_matches(query, r"=\d++(?:&|\z)"),
    }


def _entropy(column: str) -> Column:
    """Compute the Shannon entropy of each string, in bits per character."""

    def add_entropy_term(acc: Column, char: Column) -> Column:
        probability = 1 - F.length(F.replace(column, char)) / F.length(column)
        return acc - probability * F.log2(probability)

    distinct_chars = F.array_remove(F.array_distinct(F.split(column, "")), "")
    return F.aggregate(distinct_chars, F.lit(0.0), add_entropy_term)


def _parse_urls(df: DataFrame, passthrough_col: Column | str) -> DataFrame:
    url = coalesce_empty("url")
    path = F.regexp_extract(url, "://[^/?#]*+([^?#]*)", 1)
    return df.select(
        passthrough_col,
        url.alias("url"),
        extract_host(url).alias("host"),
        path.alias("path"),
    )


def _extract_suffix(kind: str) -> Column:
    return F.lower(F.regexp_extract(*_SUFFIX_PATTERNS[kind], 1))


def _assign_fold() -> Column:
    """Assign a 1-based fold by URL hash, so duplicate URLs share a fold."""
    return F.pmod(F.hash("url"), F.lit(_FOLDS)) + 1


def _compute_suffix_stats(examples_df: DataFrame, block_rate: float) -> DataFrame:
    """Return (kind, suffix, seen), materialized so joins have size statistics and can handle skew.

    ``seen[k]`` holds the URL count and block rate excluding fold ``k``; ``seen[0]`` covers all folds.
    """

    def aggregate_out_of_fold(fold: int) -> Column:
        label = F.when(F.col("fold") != fold, F.col("label"))
        smoothed_rate = (F.count_if(label == 1) + _SMOOTHING * block_rate) / (
            F.count(label) + _SMOOTHING
        )
        return F.struct(F.count(label).alias("urls"), smoothed_rate.alias("rate"))

    suffixes = F.map_from_arrays(
        F.lit(list(_SUFFIX_PATTERNS)), F.array(*map(_extract_suffix, _SUFFIX_PATTERNS))
    )
    folds_df = examples_df.withColumn("fold", _assign_fold())
    exploded_df = folds_df.select(
        F.explode(suffixes).alias("kind", "suffix"), "label", "fold"
    )
    out_of_fold_stats = F.array(*map(aggregate_out_of_fold, range(_FOLDS + 1))).alias(
        "seen"
    )
    return materialize(
        exploded_df.groupBy("kind", "suffix").agg(out_of_fold_stats), "suffixes"
    )
