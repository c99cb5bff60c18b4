"""DuckDB reference SQL for the exact values used to validate the ``estimates`` queries."""

from tonewatch.plans.common_sql import CREATED_TIME, seconds_between, utc_date

EXACT_AUTHORS = f"""
    SELECT source, {utc_date("ingest_ts")} AS ingest_date, count(*) AS posts,
           count(DISTINCT author) AS authors
    FROM post_archive WHERE author <> '' GROUP BY source, ROLLUP (ingest_date)"""

# Lower and upper delay bounds for each percentile, allowing a rank error of 0.5%.
DELAY_BOUNDS = f"""
    WITH delays AS (
        SELECT source, {seconds_between(CREATED_TIME, "ingest_ts")} AS delay FROM post_archive),
    sorted AS (
        SELECT source, count(*) AS posts, list(delay ORDER BY delay) AS delays
        FROM delays WHERE delay IS NOT NULL GROUP BY ALL)
    SELECT source, percentile, posts,
           delays[greatest(1, floor((percentile - 0.5) * posts / 100))::BIGINT] AS low,
           delays[least(posts, ceil((percentile + 0.5) * posts / 100))::BIGINT] AS high
    FROM (SELECT *, unnest([50, 90, 99]) AS percentile FROM sorted)"""
