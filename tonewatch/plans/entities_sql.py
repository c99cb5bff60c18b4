"""DuckDB reference SQL for the ``entities`` queries."""

from tonewatch.plans.common_sql import (
    NEGATIVE,
    NET_SENTIMENT,
    SENTIMENT_COUNTS,
    utc_date,
)

_POST_ENTITIES = f"""(
    SELECT record_id, source, sentiment, ingest_ts, {utc_date("ingest_ts")} AS ingest_date, mention,
           mention.text AS entity, mention.label AS label, count(*) AS occurrences
    FROM (SELECT *, unnest(entities) AS mention FROM post_archive)
    WHERE mention.text IS NOT NULL AND mention.label IS NOT NULL GROUP BY ALL)"""

_DAILY_ENTITY_COUNTS = f"""(
    SELECT ingest_date, entity, label, count(*) AS posts, {NEGATIVE} AS negative
    FROM {_POST_ENTITIES} GROUP BY ALL)"""

_ENTITY_PAIRS = f"""(
    WITH named AS (SELECT *, count(*) OVER (PARTITION BY mention) AS total FROM {_POST_ENTITIES})
    SELECT a.mention AS a, b.mention AS b, count(*) AS posts,
           count(*) FILTER (a.sentiment = 'negative') AS negative,
           max(a.total + b.total) - count(*) AS either
    FROM named a JOIN named b ON a.record_id = b.record_id AND a.mention < b.mention
    GROUP BY a.mention, b.mention)"""

ENTITY_SENTIMENT = f"""
    SELECT entity, label, sum(occurrences)::BIGINT AS mentions, count(*) AS posts,
           count(DISTINCT source) AS sources, {SENTIMENT_COUNTS}, {NET_SENTIMENT},
           min(ingest_ts) AS first_seen, max(ingest_ts) AS last_seen
    FROM {_POST_ENTITIES} GROUP BY ALL"""

TOP_DAILY_ENTITIES = f"""
    SELECT ingest_date, label,
           row_number() OVER (PARTITION BY ingest_date, label ORDER BY posts DESC, entity)::INT
               AS rank,
           entity, posts, posts / sum(posts) OVER (PARTITION BY ingest_date, label) AS share,
           negative
    FROM {_DAILY_ENTITY_COUNTS} QUALIFY rank <= 10"""

TRENDING_ENTITIES = f"""
    SELECT ingest_date, entity, label, posts, prior_posts, negative FROM (
        SELECT *, (SELECT coalesce(sum(posts), 0)::BIGINT FROM {_DAILY_ENTITY_COUNTS} earlier
                   WHERE earlier.entity = today.entity AND earlier.label = today.label
                     AND today.ingest_date - earlier.ingest_date BETWEEN 1 AND 7) AS prior_posts
        FROM {_DAILY_ENTITY_COUNTS} today)
    WHERE posts >= 5 AND 7 * posts >= 3 * prior_posts
      AND ingest_date >= (SELECT {utc_date("min(ingest_ts)")} + 7 FROM post_archive)"""

ENTITY_COMENTIONS = f"""
    SELECT a.text AS entity_a, a.label AS label_a, b.text AS entity_b, b.label AS label_b,
           posts, negative, posts / either AS jaccard
    FROM {_ENTITY_PAIRS}"""

STORYLINES = f"""
    WITH RECURSIVE ties AS MATERIALIZED (
        SELECT unnest([a, b]) AS node, unnest([b, a]) AS other
        FROM {_ENTITY_PAIRS} WHERE posts >= 2 AND 20 * posts >= either),
    reach AS (
        SELECT DISTINCT mention AS origin, mention AS node FROM {_POST_ENTITIES}
        UNION SELECT origin, other FROM reach JOIN ties USING (node))
    SELECT origin.text AS entity, origin.label AS label, min(node).text AS cluster_entity,
           min(node).label AS cluster_label, count(*) AS cluster_size
    FROM reach GROUP BY origin"""
