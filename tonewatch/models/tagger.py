"""A named entity tagger trained on the pretrained model's stored annotations.

Each token gets a BIO (beginning, inside, outside) tag based on its text, word shape and neighbours.
Entities can therefore be any length and need not appear in the training data.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonewatch.functions.evaluation import with_pushdown_barrier
from tonewatch.models.per_text import TEXT_KEY, annotate_distinct_texts
from tonewatch.models.training import (
    LearnedModel,
    Scores,
    TermClassifier,
    train_test_split,
)
from tonewatch.operators.enrich import ALLOWED_ENTITY_LABELS, with_model_input

_OUTSIDE, _BEGINS, _CONTINUES = "O", "B-", "I-"
_TAGS = (
    _OUTSIDE,
    *(
        prefix + label
        for label in ALLOWED_ENTITY_LABELS
        for prefix in (_BEGINS, _CONTINUES)
    ),
)

# Matches optional whitespace, then a word (possibly hyphenated) or one non-space character.
_TOKEN = r"(?U)\s*+(\w++(?:-\w++)*+|\S)"


class EntityTagger(LearnedModel):
    """An ``EntityModel`` for the enricher."""

    @classmethod
    def fit(cls, examples: DataFrame) -> "EntityTagger":
        """Train on the ``model_input`` and ``entities`` columns."""
        texts = _tokenise(examples).withColumn(
            "names", with_pushdown_barrier(_entity_spans())
        )
        tagged = texts.withColumn("tags", F.transform("tokens", _token_tag))
        tokens = _token_rows(tagged).select(
            "terms", F.get("tags", "at").alias("target")
        )
        return cls(TermClassifier.fit(tokens, _TAGS, 1 << 17, smoothing=0.2))

    def recognise(self, inputs: DataFrame) -> DataFrame:
        annotated = annotate_distinct_texts(inputs, self._mentions)
        return annotated.withColumn("entities", F.coalesce("entities", F.array()))

    def _mentions(self, texts: DataFrame) -> DataFrame:
        """Predict BIO tags and merge tokens into entities, each labelled by majority vote."""
        tokens = _token_rows(_tokenise(texts)).select(TEXT_KEY, "at", "spaced", "terms")
        entity_tokens = self.classifier.predict(tokens).filter(
            F.col("predicted") != _OUTSIDE
        )
        token_window = Window.partitionBy(TEXT_KEY).orderBy("at")
        is_consecutive = F.lag("at").over(token_window).eqNullSafe(F.col("at") - 1)
        with_start_flags = entity_tokens.withColumn(
            "starts", F.col("predicted").startswith(_BEGINS) | ~is_consecutive
        )
        with_span_ids = with_start_flags.withColumn(
            "run", F.count_if("starts").over(token_window)
        )
        entity_text = F.array_join(
            F.sort_array(F.collect_list(F.struct("at", "spaced")))["spaced"], ""
        )
        entities = with_span_ids.groupBy(TEXT_KEY, "run").agg(
            F.regexp_replace(entity_text, r"(?U)\A\s+", "").alias("text"),
            F.mode(F.substring_index("predicted", "-", -1), deterministic=True).alias(
                "label"
            ),
        )
        mentions = F.collect_list(
            F.struct("run", F.struct("text", "label").alias("mention"))
        )
        return entities.groupBy(TEXT_KEY).agg(
            F.sort_array(mentions)["mention"].alias("entities")
        )


def tagger_examples(posts: DataFrame) -> DataFrame:
    """Return stored posts that have text and an entity list, with a train/test flag."""
    is_annotated = F.col("text").isNotNull() & F.col("entities").isNotNull()
    examples = with_model_input(
        train_test_split(posts, "text", "entities").filter(is_annotated)
    )
    return examples.select("record_id", "model_input", "entities", "held_out")


def precision_and_recall(predicted: DataFrame, expected: DataFrame) -> Scores:
    """Compute precision, recall and F1. Inputs must be deduplicated and have the same columns."""
    joined = predicted.withColumn("in_predicted", F.lit(True)).join(
        expected.withColumn("in_stored", F.lit(True)), predicted.columns, "full"
    )
    true_positives = F.count_if(F.col("in_predicted") & F.col("in_stored"))
    scores = joined.agg(
        F.try_divide(true_positives, F.count("in_predicted")).alias("precision"),
        F.try_divide(true_positives, F.count("in_stored")).alias("recall"),
        F.try_divide(
            2 * true_positives, F.count("in_predicted") + F.count("in_stored")
        ).alias("f1"),
    )
    return scores.first().asDict()


def _tokens(text: Column | str, spaced: bool = False) -> Column:
    return F.regexp_extract_all(text, F.lit(_TOKEN), 0 if spaced else 1)


def _tokenise(texts: DataFrame) -> DataFrame:
    """Tokenise ``model_input`` into raw ``tokens``, normalised ``words`` and word ``shapes``."""
    normalised = F.regexp_replace(F.array_join("tokens", " "), r"\d+", "0")
    derived_columns = {
        "words": F.split(F.lower(normalised), " "),
        "shapes": F.split(_shape(normalised), " "),
    }
    return texts.withColumn("tokens", _tokens("model_input")).withColumns(
        derived_columns
    )


def _entity_spans() -> Column:
    """Return (size, first, last, label) for each span of ``tokens`` that matches an entity."""

    def find_spans(entity: Column) -> Column:
        entity_tokens = entity["tokens"]
        size = F.size(entity["tokens"])

        def match_span_at(token: Column, start: Column) -> Column:
            is_match = (token == F.get(entity_tokens, 0)) & (
                F.slice("tokens", start + 1, size) == entity_tokens
            )
            span = F.struct(size, start, start + size - 1, entity["label"])
            return F.when(
                is_match,
                span.cast("struct<size:int, first:int, last:int, label:string>"),
            )

        return F.array_compact(F.transform("tokens", match_span_at))

    allowed_entities = F.array_distinct(
        F.filter(
            "entities", lambda entity: entity["label"].isin(*ALLOWED_ENTITY_LABELS)
        )
    )
    tokenised_entities = F.transform(
        allowed_entities,
        lambda entity: entity.withField("tokens", _tokens(entity["text"])),
    )
    return F.flatten(F.transform(tokenised_entities, find_spans))


def _token_tag(token: Column, at: Column) -> Column:
    """Return the BIO tag for token index ``at``, using the longest covering span in ``names``."""
    longest_span = F.array_max(
        F.filter("names", lambda span: at.between(span["first"], span["last"]))
    )
    prefix = F.when(longest_span["first"] == at, _BEGINS).otherwise(_CONTINUES)
    return F.coalesce(F.concat(prefix, longest_span["label"]), F.lit(_OUTSIDE))


def _token_rows(texts: DataFrame) -> DataFrame:
    """Explode texts into one row per token.

    Adds ``at`` (token index), ``spaced`` (text with leading whitespace) and ``terms`` (features).
    """

    def word_at(offset: int) -> Column:
        return F.get("words", F.col("at") + offset)

    def shape_at(offset: int) -> Column:
        return F.nvl(F.get("shapes", F.col("at") + offset), F.lit(""))

    features = [
        [word_at(0)],
        [word_at(0), shape_at(0)],
        [shape_at(-1), shape_at(0), shape_at(1)],
        [word_at(-1), shape_at(0)],
        [shape_at(0), word_at(1)],
        [shape_at(0), shape_at(1), word_at(2)],
    ]
    terms = F.array(
        *(F.hash(F.lit(index), *parts) for index, parts in enumerate(features))
    )
    tokens = F.posexplode(_tokens("model_input", spaced=True)).alias("at", "spaced")
    return texts.select("*", tokens).withColumn("terms", terms)


def _shape(text: Column) -> Column:
    """Return the word shape of ``text``, e.g. 'Xx x X' for 'Bank of ACME'."""
    return F.regexp_replace(F.regexp_replace(text, r"\p{Lu}+", "X"), r"\p{Ll}+", "x")
