"""Shared DuckDB SQL fragments for the reference queries used in tests.

The queries expect each input table to be registered as a view with the same name.
"""

from tonewatch.schemas import ENRICHED_FIELDS, METRIC_FIELDS

_INTEGER_TYPES = "('BIGINT', 'UBIGINT')"
_JSON_TYPES = {
    "int": _INTEGER_TYPES,
    "bigint": _INTEGER_TYPES,
    "double": "('BIGINT', 'UBIGINT', 'DOUBLE')",
    "boolean": "('BOOLEAN')",
}


def _extract_json_field(name: str, data_type: str) -> str:
    text_expr = f"json_extract_string(body, '$.{name}')"
    if data_type == "string":
        return f'{text_expr} AS "{name}"'
    if data_type in _JSON_TYPES:
        return f"""CASE WHEN json_type(body, '$.{name}') IN {_JSON_TYPES[data_type]}
                   THEN try_cast({text_expr} AS {data_type}) END AS {name}"""
    return f"""json_transform(json_extract(body, '$.{name}'),
               '[{{"text": "VARCHAR", "label": "VARCHAR"}}]') AS {name}"""


def decode_messages(messages: str) -> str:
    """Decode all post and metric fields; ``body`` is null unless the value is a JSON object."""
    fields = ", ".join(
        _extract_json_field(*field)
        for field in (ENRICHED_FIELDS | METRIC_FIELDS).items()
    )
    return f"""(
        SELECT *, {fields} FROM (
            SELECT *, CASE WHEN try(json_type(utf8)) = 'OBJECT' THEN utf8 END AS body
            FROM (SELECT *, try(decode(value)) AS utf8 FROM {messages})))"""


def parse_json_messages(messages: str) -> str:
    return f"(FROM {decode_messages(messages)} WHERE body IS NOT NULL)"


def valid_posts(messages: str) -> str:
    return f"(FROM {decode_messages(messages)} WHERE id IS NOT NULL AND source IS NOT NULL)"


def first_rows(relation: str, keys: str, order_by: str) -> str:
    return f"(FROM {relation} QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {order_by}) = 1)"


def floor_time(time: str, seconds: int) -> str:
    return f"to_timestamp(floor(epoch_us({time}) / {seconds}e6) * {seconds})"


def utc_date(time: str) -> str:
    return f"timezone('UTC', {time})::DATE"


def utc_text(time: str) -> str:
    return f"strftime(timezone('UTC', {time}), '%Y-%m-%d %H:%M:%S')"


def seconds_between(start: str, end: str) -> str:
    return f"(epoch_us({end}) - epoch_us({start})) / 1e6"


def window_metrics(posts: str, time: str) -> str:
    window_start = floor_time(time, 300)
    return f"""
        SELECT {utc_text(window_start)} AS window_start,
               {utc_text(f"{window_start} + INTERVAL 5 MINUTE")} AS window_end,
               source, sentiment, count(*) AS post_count, avg(confidence) AS avg_confidence
        FROM {posts} GROUP BY ALL"""


def model_inputs(posts: str) -> str:
    return rf"""(
        SELECT *, left(text, 512) AS model_input FROM {posts}
        WHERE regexp_matches(left(text, 512), '[^\p{{Z}}\x09-\x0D\x1C-\x1F\x85]'))"""


WORDS = r"list_transform(regexp_extract_all(left(text, 512), '\p{L}+'), lambda run: lower(run))"


def classify_posts(posts: str) -> str:
    """Classify non-blank posts with the sentiment lexicon, using integer arithmetic."""
    return f"""(
        WITH numbered AS MATERIALIZED (
            SELECT COLUMNS(lambda name: name NOT IN ('sentiment', 'confidence')),
                   row_number() OVER () AS post_number
            FROM {model_inputs(posts)}),
        hits AS (
            SELECT post_number, count(*) FILTER (polarity = 'positive') AS p,
                   count(*) FILTER (polarity = 'negative') AS n
            FROM (SELECT post_number, unnest({WORDS} || ['']) AS word FROM numbered)
            LEFT JOIN (FROM sentiment_lexicon WHERE word <> '') USING (word) GROUP BY ALL),
        shares AS (
            SELECT *, p + n + 2 AS parts, (greatest(p, n) + 1) * 10000 // parts AS whole,
                   (greatest(p, n) + 1) * 10000 % parts AS rest
            FROM hits)
        SELECT numbered.*, p::INT AS positive_hits, n::INT AS negative_hits,
               if(p >= n, 'positive', 'negative') AS sentiment,
               (whole + (2 * rest + whole % 2 > parts)::INT) / 1e4 AS confidence
        FROM numbered JOIN shares USING (post_number))"""


def mentions(posts: str) -> str:
    """Find gazetteer matches in each distinct input as (model_input, entity, label, position)."""
    return rf"""(
        WITH RECURSIVE matches AS MATERIALIZED (
            SELECT model_input, name, label, start, start + length(name) AS stop
            FROM (SELECT *, unnest(range(1, length(model_input) + 1)) AS start
                  FROM (SELECT DISTINCT left(text, 512) AS model_input FROM {posts})
                  JOIN entity_gazetteer ON contains(model_input, name))
            WHERE substr(model_input, start, length(name)) = name AND NOT regexp_matches(
                substr(' ' || model_input, start, 1) || substr(model_input, stop, 1),
                '[\p{{L}}\p{{Nd}}]')),
        taken AS (
            SELECT DISTINCT model_input, '' AS name, '' AS label, 0::BIGINT AS stop FROM matches
            UNION ALL
            SELECT model_input, matches.name, matches.label, matches.stop
            FROM taken JOIN matches USING (model_input) WHERE start >= taken.stop
            QUALIFY row_number() OVER (
                PARTITION BY model_input ORDER BY start, matches.stop DESC) = 1)
        SELECT model_input, name AS entity, label,
               row_number() OVER (PARTITION BY model_input ORDER BY stop)::INT AS position
        FROM taken WHERE label IN ('PERSON', 'ORG', 'GPE'))"""


def enrich_posts(posts: str) -> str:
    """Add gazetteer matches to the output of ``classify_posts`` as ``found_entities``."""
    return f"""(
        SELECT * EXCLUDE (found), coalesce(found, []) AS found_entities
        FROM {classify_posts(posts)} LEFT JOIN (
            SELECT model_input, list({{'text': entity, 'label': label}} ORDER BY position) AS found
            FROM {mentions(posts)} GROUP BY ALL) USING (model_input))"""


ALL_MESSAGES = "(FROM raw_messages UNION ALL FROM enriched_messages UNION ALL FROM metric_messages)"

FIRST_STORED = first_rows("post_archive", "source, id", "ingest_ts, record_id")

FIRST_ARRIVED = first_rows(
    valid_posts("raw_messages"),
    "source, id",
    "arrived_at, topic_name, msg_partition, msg_offset",
)

POSITIVE = "count(*) FILTER (sentiment = 'positive')"
NEGATIVE = "count(*) FILTER (sentiment = 'negative')"
SENTIMENT_COUNTS = f"{POSITIVE} AS positive, {NEGATIVE} AS negative"
NET_SENTIMENT = (
    f"({POSITIVE} - {NEGATIVE}) / nullif({POSITIVE} + {NEGATIVE}, 0) AS net_sentiment"
)

CREATED_TIME = r"""
    CASE WHEN regexp_full_match(created_at, '\d{1,10}')
         THEN to_timestamp(nullif(try_cast(created_at AS BIGINT), 0))
         WHEN regexp_full_match(created_at,
             '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)')
         THEN try_cast(created_at AS TIMESTAMPTZ) END"""


def current_metrics(messages: str) -> str:
    return first_rows(
        rf"""(FROM {decode_messages(messages)}
              WHERE post_count IS NOT NULL AND source IS NOT NULL
                AND regexp_full_match(window_start, '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d')
                AND try_strptime(window_start, '%Y-%m-%d %H:%M:%S') IS NOT NULL)""",
        "window_start, source, sentiment",
        "post_count DESC, ingest_ts DESC, msg_partition DESC, msg_offset DESC",
    )


CURRENT_METRICS = current_metrics("metric_messages")
