"""Reference SQL for the only ``learning`` query that DuckDB can reproduce exactly."""

from tonewatch.plans.common_sql import FIRST_STORED, NEGATIVE, POSITIVE, WORDS

WORD_POLARITIES = f"""
    WITH posts AS (FROM {FIRST_STORED} WHERE sentiment IN ('positive', 'negative')),
    counts AS (
        SELECT word, {POSITIVE} AS positive_posts, {NEGATIVE} AS negative_posts
        FROM (SELECT sentiment, unnest(list_distinct({WORDS})) AS word FROM posts)
        GROUP BY word HAVING count(*) >= 5),
    odds AS (
        SELECT *, (positive_posts + 1) * (SELECT {NEGATIVE} + 2 FROM posts) AS in_favour,
               (negative_posts + 1) * (SELECT {POSITIVE} + 2 FROM posts) AS against
        FROM counts)
    SELECT word, positive_posts, negative_posts, in_favour / against AS likelihood_ratio,
           if(in_favour >= against, 'positive', 'negative') AS polarity,
           sentiment_lexicon.polarity AS listed_polarity
    FROM odds LEFT JOIN sentiment_lexicon USING (word)"""
