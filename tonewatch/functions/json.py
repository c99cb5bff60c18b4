"""Strict JSON parsing and lossless JSON editing."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewatch.functions.evaluation import with_pushdown_barrier

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_LITERAL_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
# Everything up to and including the next bracket or comma outside a string.
_UP_TO_DELIMITER_PATTERN = (
    rf'(?:[^"{{}}\[\],]++|{_STRING_LITERAL_PATTERN})*+[{{}}\[\],]'
)
_MEMBER_PATTERN = rf"(?s)\A\s*+({_STRING_LITERAL_PATTERN})\s*+:\s*+(.*\S)"
_NUMBER_PATTERN = r"-?\d[\d.eE+-]*+"
# Java's string format for a double, and its maximum length in bytes.
_FORMATTED_DOUBLE_PATTERN = r'\A(?:-?\d+\.\d+(?:E-?\d+)?|"-?Infinity")\z'
_MAX_DOUBLE_LENGTH = 26

# The sentinel key is random so that it cannot collide with a key in a message.
_END_SENTINEL = f"end_{uuid.uuid4().hex}"


def with_parsed_json(
    df: DataFrame, output_col: str, payload: Column, schema: str
) -> DataFrame:
    """Parse ``payload`` into a struct column, null unless it is exactly one UTF-8 JSON object.

    A field with the wrong type becomes null without affecting the others. ``from_json`` alone
    cannot distinguish malformed JSON from an object missing the schema's fields, and it ignores
    trailing content. Parsing the payload as the first element of a two-element array, whose
    second element must contain the sentinel key, handles both cases in a single pass.
    """
    json_text = payload.cast("string")
    sentinel_suffix = F.lit(f',{{"{_END_SENTINEL}":true}}]')
    json_array = F.when(
        F.is_valid_utf8(json_text), F.concat(F.lit("["), json_text, sentinel_suffix)
    )
    fields_ddl = ", ".join(filter(None, [schema, f"{_END_SENTINEL} boolean"]))
    parsed = F.from_json(
        json_array, f"array<struct<{fields_ddl}>>", _STRICT_JSON_OPTIONS
    )
    parsed_df = df.withColumn(output_col, with_pushdown_barrier(parsed))
    record = F.get(output_col, 0)
    sentinel = F.get(output_col, 1)
    is_valid = (
        (F.array_size(output_col) == 2) & record.isNotNull() & sentinel[_END_SENTINEL]
    )
    return parsed_df.withColumn(
        output_col,
        F.when(is_valid, record.dropFields(_END_SENTINEL) if schema else F.struct()),
    )


def extract_verbatim_field(parsed_field: Column, key: str, payload: Column) -> Column:
    """Return a string field parsed from ``payload``, preserving its original numeric formatting.

    Spark parses a floating-point number in a string field as a double and reformats it, so the
    few values that look like a formatted double are re-extracted from the raw JSON.
    """
    raw_number = F.regexp_extract(
        payload.cast("string"), rf'(?s)\A.*"{key}"\s*+:\s*+({_NUMBER_PATTERN})', 1
    )
    values_match = raw_number.try_cast("double") == F.btrim(
        parsed_field, F.lit('"')
    ).try_cast("double")
    looks_like_double = (
        F.octet_length(parsed_field) <= _MAX_DOUBLE_LENGTH
    ) & parsed_field.rlike(_FORMATTED_DOUBLE_PATTERN)
    return F.when(
        looks_like_double, F.when(values_match, raw_number).otherwise(parsed_field)
    ).otherwise(parsed_field)


def to_json_object(*fields: Column | str) -> Column:
    """Serialize the columns as a JSON object, omitting null fields."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "true"})


def split_json_members(json_text: Column) -> Column:
    """Split a JSON object into an array of its verbatim top-level ``"key": value`` members."""

    def consume_token(acc: Column, token: Column) -> Column:
        delimiter = F.right(token, F.lit(1))
        depth = acc["depth"] + F.when(delimiter.isin("{", "["), 1).when(
            delimiter == ",", 0
        ).otherwise(-1)
        ends_member = (depth == 0) | ((depth == 1) & (delimiter == ","))
        # Valid JSON never contains an unescaped NUL, so it is safe to use as the member separator.
        delimited_token = F.when(
            ends_member, F.overlay(token, F.lit("\0"), F.length(token))
        ).otherwise(token)
        buffer = F.when(acc["depth"] == 0, "").otherwise(
            F.concat(acc["text"], delimited_token)
        )
        return F.struct(depth.alias("depth"), buffer.alias("text"))

    tokens = F.regexp_extract_all(json_text, F.lit(_UP_TO_DELIMITER_PATTERN), 0)
    initial_state = F.struct(F.lit(0).alias("depth"), F.lit("").alias("text"))
    members = F.split(
        F.aggregate(tokens, initial_state, consume_token)["text"], r"\x00"
    )
    return F.filter(members, lambda member: member.contains(":"))


def extract_member_key(member: Column) -> Column:
    return parse_json_scalar(F.regexp_extract(member, _MEMBER_PATTERN, 1))


def extract_member_value(member: Column) -> Column:
    return F.regexp_extract(member, _MEMBER_PATTERN, 3)


def parse_json_scalar(json_text: Column) -> Column:
    """Unquote and unescape a JSON string, or return a JSON boolean as a string."""
    return F.get(
        F.from_json(F.concat(F.lit("["), json_text, F.lit("]")), "array<string>"), 0
    )


def infer_json_type(json_text: Column) -> Column:
    """Infer the type of a JSON value from its first character."""
    first_char = F.left(json_text, F.lit(1))
    return (
        F.when(first_char == "n", "null")
        .when(first_char == '"', "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def upsert_json_fields(
    df: DataFrame, json_col: str, field_names: Sequence[str]
) -> DataFrame:
    """Upsert the named columns into the JSON object in ``json_col``, keeping other members verbatim.

    An object is split into members only if it may already contain one of the field names, either
    literally or with Unicode escapes. The object must have at least one key outside
    ``field_names``, and at least one of the named columns must be non-null.
    """
    json_text = F.col(json_col).cast("string")
    may_contain_fields = json_text.rlike(rf'"(?:{"|".join(field_names)})"|\\u00[4-7]')
    other_members = F.filter(
        split_json_members(json_text),
        lambda member: ~extract_member_key(member).isin(*field_names),
    )
    json_prefix = F.when(
        may_contain_fields, F.concat(F.lit("{"), F.array_join(other_members, ","))
    )
    json_prefix = json_prefix.otherwise(F.regexp_extract(json_text, r"(?s)\A(.*)\}", 1))
    merged = F.concat(
        json_prefix, F.lit(","), F.substr(to_json_object(*field_names), F.lit(2))
    )
    return df.withColumn(json_col, merged.cast(df.schema[json_col].dataType))


def json_schema_signature(json_text: Column) -> Column:
    """Return a signature shared only by JSON documents with the same keys and value types."""
    return F.coalesce(F.schema_of_variant(F.try_parse_json(json_text)), json_text)


def explode_json_fields(df: DataFrame, json_text: Column) -> DataFrame:
    """Explode a JSON object into one row per top-level key.

    Adds ``field``, ``json_value``, ``json_type`` and ``is_first_field``. Duplicate keys keep
    their last value. An empty object produces one row with a null ``field``.
    """
    reversed_entries = F.transform(
        F.reverse(split_json_members(json_text)),
        lambda member: F.struct(
            extract_member_key(member).alias("field"),
            extract_member_value(member).alias("json_value"),
        ),
    )
    deduplicated_entries = F.filter(
        "_entries",
        lambda entry, i: F.array_position("_entries.field", entry["field"]) == i + 1,
    )
    exploded_entry = F.posexplode_outer(deduplicated_entries).alias("_at", "_entry")
    entries_df = df.withColumn("_entries", with_pushdown_barrier(reversed_entries))
    return entries_df.select(*df.columns, exploded_entry).select(
        *df.columns,
        "_entry.*",
        infer_json_type(F.col("_entry.json_value")).alias("json_type"),
        (F.coalesce("_at", F.lit(0)) == 0).alias("is_first_field"),
    )
