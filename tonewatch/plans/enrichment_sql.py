"""DuckDB reference SQL for the ``enrichment`` queries."""

from tonewatch.plans.common_sql import (
    classify_posts,
    enrich_posts,
    floor_time,
    mentions,
    model_inputs,
    parse_json_messages,
)

MODEL_INPUTS = f"""
    SELECT topic_name, msg_partition, msg_offset, model_input, length(text)::INT AS text_length,
           length(text) > 512 AS truncated,
           '[' || coalesce(source, '?') || '] ' || left(text, 60) AS preview
    FROM {model_inputs(parse_json_messages("raw_messages"))}"""

WORD_LIST_LABELS = f"""
    SELECT record_id, positive_hits, negative_hits, sentiment, confidence
    FROM {classify_posts("post_archive")}"""

FAILING_MODEL_LABELS = rf"""
    SELECT record_id, label AS sentiment,
           if(label IN ('unknown', 'neutral'), 0,
              round_even((512 + length(model_input)) * 10000 / 1024, 0)) / 1e4 AS confidence
    FROM (SELECT *, CASE WHEN regexp_matches(model_input, '[^\x00-\x7F]|<') THEN 'unknown'
                         WHEN suffix(model_input, '?') THEN 'neutral'
                         WHEN length(model_input) % 2 = 0 THEN 'positive'
                         ELSE 'negative' END AS label
          FROM {model_inputs("post_archive")})"""

GAZETTEER_MENTIONS = f"""
    SELECT record_id, position, entity, label
    FROM post_archive JOIN {mentions("post_archive")} ON model_input = left(text, 512)"""

EXAMPLE_MODEL_ANNOTATIONS = f"""
    SELECT record_id, text, if(contains(model_input, '!'), 'excited', 'calm') AS sentiment,
           round_even(length(model_input) * 10000 / 512, 0) / 1e4 AS confidence,
           [{{'text': run, 'label': ['PERSON', 'ORG', 'GPE'][length(run) % 5 + 1]}}
            FOR run IN regexp_extract_all(model_input, '[A-Za-z]+')
            IF run < 'a' AND length(run) % 5 < 3] AS entities,
           true AS enriched
    FROM {model_inputs("post_archive")}"""

REENRICHED_POSTS = f"""
    SELECT record_id, old_sentiment, sentiment, confidence, found_entities AS entities,
           old_sentiment IS DISTINCT FROM sentiment AS changed
    FROM {enrich_posts("(SELECT *, sentiment AS old_sentiment FROM post_archive)")}"""

MODEL_HEALTH = f"""
    SELECT {floor_time("ingest_ts", 3600)} AS hour_start, source, count(*) AS posts,
           count(*) FILTER (sentiment = 'unknown') AS failed,
           count(*) FILTER (sentiment IS NULL) AS unlabelled, failed / posts AS failure_rate,
           min(confidence) FILTER (sentiment <> 'unknown') AS min_confidence,
           median(confidence) FILTER (sentiment <> 'unknown') AS median_confidence
    FROM post_archive GROUP BY hour_start, source"""

_LABELLED = """(
    SELECT *, sentiment AS stored FROM post_archive WHERE sentiment IN ('positive', 'negative'))"""

WORD_LIST_AGREEMENT = f"""
    SELECT source, floor(confidence * 10) / 10 AS confidence_from, count(*) AS posts,
           count(*) FILTER (sentiment = stored) AS agreed, agreed / posts AS agreement
    FROM {classify_posts(_LABELLED)} GROUP BY source, confidence_from"""
