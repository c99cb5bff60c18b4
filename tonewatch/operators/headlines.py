"""Transformations for the headline feed, which fetches one page of articles per news category."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewatch.functions.text import is_null_or_empty, coalesce_empty
from tonewatch.functions.time import HOUR, floor_time
from tonewatch.operators.dedup import first_by
from tonewatch.schemas import HEADLINES, POST_KEY

# News categories collected by default.
CATEGORIES = ("technology", "business", "science", "health", "general")


@dataclass(frozen=True)
class HeadlineScope:
    """Category and language filters for requests, with a limit on articles per request."""

    categories: tuple[str, ...] = CATEGORIES
    language: str = "en"
    page_size: int = 10

    def requests(self, polls: DataFrame) -> DataFrame:
        in_scope = F.col("category").isin(*self.categories) & (
            F.col("language") == self.language
        )
        return polls.filter(in_scope)

    def articles(self) -> Column:
        return F.slice("response.articles", 1, self.page_size)


def article_defect(article: Column) -> Column:
    """Return the validation error for an article, or null if it is valid."""
    return (
        F.when(article.isNull(), "missing article")
        .when(article["title"].isNull(), "missing title")
        .when(is_null_or_empty(article["url"]), "missing url")
    )


def headline_sightings(
    polls: DataFrame, scope: HeadlineScope = HeadlineScope()
) -> DataFrame:
    """Convert each occurrence of a valid article to a post with an ``arrival`` sort key."""
    exploded = scope.requests(polls).select(
        "fetch_id",
        "fetched_at",
        "category",
        F.posexplode(scope.articles()).alias("index", "entry"),
    )
    article = F.col("entry")
    return exploded.filter(article_defect(article).isNull()).select(
        F.md5(article["url"]).alias("id"),
        F.lit(HEADLINES).alias("source"),
        F.concat(
            article["title"], F.lit(" "), coalesce_empty(article["description"])
        ).alias("text"),
        coalesce_empty(article["author"]).alias("author"),
        F.col("category").alias("topic"),
        article["url"].alias("url"),
        coalesce_empty(article["publishedAt"]).alias("created_at"),
        "fetched_at",
        F.struct("fetched_at", "fetch_id", "index").alias("arrival"),
    )


def headline_posts(
    polls: DataFrame, scope: HeadlineScope = HeadlineScope()
) -> DataFrame:
    """Return one post per URL, keeping its first occurrence across categories."""
    return first_by(headline_sightings(polls, scope), POST_KEY, ["arrival"]).drop(
        "arrival"
    )


def poll_yield(polls: DataFrame, scope: HeadlineScope = HeadlineScope()) -> DataFrame:
    """Count requests, valid articles and new articles per category and hour."""
    hour = floor_time("fetched_at", HOUR).alias("hour_start")
    valid_articles = F.filter(
        scope.articles(), lambda article: article_defect(article).isNull()
    )
    requests = scope.requests(polls).select(
        "fetch_id",
        "category",
        hour,
        F.coalesce(F.array_size(valid_articles), F.lit(0)).alias("articles"),
    )
    occurrences = headline_sightings(polls, scope).select(
        "id", "arrival", F.col("topic").alias("category"), hour
    )
    return (
        requests.distinct()
        .unionByName(
            first_by(occurrences, ["id"], ["arrival"]), allowMissingColumns=True
        )
        .groupBy("category", "hour_start")
        .agg(
            F.count("fetch_id").alias("requests"),
            F.sum("articles").alias("articles"),
            F.count("id").alias("new_articles"),
        )
        .withColumn("new_per_request", F.col("new_articles") / F.col("requests"))
    )
