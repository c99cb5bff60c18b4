"""Decoding and encoding of topic messages. All but ``field_profile`` also support streaming."""

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewatch.functions.json import (
    extract_verbatim_field,
    to_json_object,
    json_schema_signature,
    explode_json_fields,
    with_parsed_json,
)
from tonewatch.operators.skew import join_skewed
from tonewatch.schemas import (
    COMMENTS,
    ENRICHED_FIELDS,
    HEADLINES,
    METRIC_FIELDS,
    POST_FIELDS,
    POST_KEY,
    STORIES,
    to_ddl,
)
from tonewatch.sources.scratch import materialize

# Source-specific fields, mapped to the sources whose collectors send them.
_SOURCES_BY_FIELD = {
    "topic": (HEADLINES, COMMENTS),
    "url": (STORIES, HEADLINES),
    "video_id": (COMMENTS,),
    "score": (STORIES,),
    "like_count": (COMMENTS,),
}

# Patterns that select which story ``created_at`` values are serialized as JSON numbers.
EPOCH_SECONDS_PATTERN = r"\A(0|[1-9]\d{0,9})\z"
INTEGER_PATTERN = r"\A(0|-?[1-9]\d*)\z"

_FIELD_TYPES = ENRICHED_FIELDS | METRIC_FIELDS


def decode(messages: DataFrame, fields: Iterable[str] = ()) -> DataFrame:
    """Add the given post or metric fields and a ``readable`` flag for valid JSON objects.

    Only the requested fields are parsed. Malformed values yield nulls instead of failing the job.
    """
    field_types = {name: _FIELD_TYPES[name] for name in fields}
    parsed = with_parsed_json(messages, "_body", F.col("value"), to_ddl(field_types))
    decoded = parsed.select(
        "*", F.col("_body").isNotNull().alias("readable"), "_body.*"
    )
    # Spark parses numbers that overflow a double as infinity, which would corrupt averages.
    double_fields = (name for name, dtype in field_types.items() if dtype == "double")
    finite_cols = {
        name: F.when(F.abs(name) < math.inf, F.col(name)) for name in double_fields
    }
    string_fields = (name for name, dtype in field_types.items() if dtype == "string")
    verbatim_cols = {
        name: extract_verbatim_field(F.col(name), name, F.col("value"))
        for name in string_fields
    }
    return decoded.withColumns(finite_cols | verbatim_cols).drop("_body")


def parse_json_messages(messages: DataFrame, fields: Iterable[str] = ()) -> DataFrame:
    """Parse the given fields, dropping messages whose value is not a JSON object."""
    return decode(messages, fields).filter("readable").drop("readable")


def is_valid_post() -> Column:
    """Check that ``id`` and ``source`` are non-null. Empty strings are valid."""
    return F.col("id").isNotNull() & F.col("source").isNotNull()


def valid_posts(messages: DataFrame, fields: Iterable[str] = ()) -> DataFrame:
    """Parse the post key and the given fields, keeping only messages with a valid post."""
    return parse_json_messages(messages, dict.fromkeys([*POST_KEY, *fields])).filter(
        is_valid_post()
    )


def encode_posts(
    posts: DataFrame, numeric_time_pattern: str = EPOCH_SECONDS_PATTERN
) -> DataFrame:
    """Serialize each post to a JSON ``value`` in its collector's format, without annotations."""
    fields = {name: F.col(name) for name in POST_FIELDS if name in posts.columns}
    for name in fields.keys() & _SOURCES_BY_FIELD.keys():
        fields[name] = F.when(
            F.col("source").isin(*_SOURCES_BY_FIELD[name]), F.col(name)
        )
    with_numeric_time = fields | {"created_at": F.col("created_at").try_cast("bigint")}
    is_numeric_time = (F.col("source") == STORIES) & F.col("created_at").rlike(
        numeric_time_pattern
    )
    value = F.when(is_numeric_time, _as_json(with_numeric_time)).otherwise(
        _as_json(fields)
    )
    return posts.withColumn("value", value)


def encode_metrics(metrics: DataFrame) -> DataFrame:
    """Serialize the six fields of each window metric to a JSON ``value``, omitting nulls."""
    return metrics.withColumn("value", to_json_object(*METRIC_FIELDS))


def field_profile(messages: DataFrame) -> DataFrame:
    """Profile the frequency of each top-level key and JSON type per topic, without a schema.

    Shows what the declared schemas drop (unknown keys) or parse as null (type mismatches).
    Messages are grouped by schema signature first, so only one sample per group is exploded.
    """
    payload = F.col("value").cast("string")
    signatures = (
        parse_json_messages(messages)
        .groupBy("topic_name", json_schema_signature(payload).alias("shape"))
        .agg(F.count("*").alias("messages"), F.any_value(payload).alias("example"))
    )
    counts = (
        explode_json_fields(signatures, F.col("example"))
        .groupBy("topic_name", "field", "json_type")
        .agg(
            F.sum("messages").alias("messages"),
            F.sum(F.when(F.col("is_first_field"), F.col("messages"))).alias("objects"),
        )
    )
    counts = materialize(counts, "field-counts")
    totals = counts.groupBy("topic_name").agg(F.sum("objects").alias("objects"))
    field_counts = counts.filter(F.col("field").isNotNull()).drop("objects")
    return (
        join_skewed(field_counts, totals, ["topic_name"])
        .withColumn("share", F.col("messages") / F.col("objects"))
        .drop("objects")
    )


def _as_json(fields: dict[str, Column]) -> Column:
    return to_json_object(*(column.alias(name) for name, column in fields.items()))
