"""Reports on entity mentions. An entity is identified by its exact (text, label) pair."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonewatch.functions.measures import (
    NEGATIVE,
    count_sentiment,
    net_sentiment,
    ratio_at_least,
    sentiment_counts,
)
from tonewatch.functions.time import to_utc_date

ENTITY_KEY = ("entity", "label")


def valid_mentions() -> Column:
    """Filter ``entities`` to mentions with a non-null text and label, preserving duplicates."""
    return F.filter(
        "entities", lambda x: x["text"].isNotNull() & x["label"].isNotNull()
    )


def explode_distinct_entities(posts: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per post and distinct entity, with the given post columns."""
    distinct_entities = F.inline(F.array_distinct(valid_mentions())).alias(*ENTITY_KEY)
    return posts.select(distinct_entities, *columns)


def entity_sentiment(posts: DataFrame) -> DataFrame:
    """Aggregate mention, post and source counts, sentiment and first/last seen times per entity.

    Each post's mentions are sorted once and each entity's first occurrence is flagged, so a post
    counts only once per entity.
    """
    with_mentions = posts.withColumn("ordered", F.sort_array(valid_mentions()))

    def flag_first(mention: Column, index: Column) -> Column:
        return mention.withField(
            "is_first", ~mention.eqNullSafe(F.get("ordered", index - 1))
        )

    return (
        with_mentions.select(
            F.inline(F.transform("ordered", flag_first)),
            "source",
            "sentiment",
            "ingest_ts",
        )
        .withColumnRenamed("text", "entity")
        .withColumn("sentiment", F.when(F.col("is_first"), F.col("sentiment")))
        .groupBy(*ENTITY_KEY)
        .agg(
            F.count("*").alias("mentions"),
            F.count_if("is_first").alias("posts"),
            F.count_distinct("source").alias("sources"),
            *sentiment_counts(),
            F.min("ingest_ts").alias("first_seen"),
            F.max("ingest_ts").alias("last_seen"),
        )
        .select(
            *ENTITY_KEY,
            "mentions",
            "posts",
            "sources",
            "positive",
            "negative",
            net_sentiment(),
            "first_seen",
            "last_seen",
        )
    )


def top_daily_entities(posts: DataFrame, top: int = 10) -> DataFrame:
    """Return the most mentioned entities per day and label, with their share of the group total.

    Each group's total is a subtotal row with a null entity, which ranks first. The rank filter
    lets each task keep only its local top rows, so no single task sorts a full day of data.
    """
    group_cols = ["ingest_date", "label"]
    counts = (
        _entities_with_date(posts)
        .groupingSets([group_cols, [*group_cols, "entity"]], *group_cols, "entity")
        .agg(F.count("*").alias("posts"), count_sentiment(NEGATIVE))
    )
    window = Window.partitionBy(*group_cols).orderBy(
        F.desc("posts"), F.asc_nulls_first("entity")
    )
    return (
        counts.withColumn("place", F.row_number().over(window))
        .filter(F.col("place") <= top + 1)
        .withColumn(
            "share",
            F.col("posts") / F.max("posts").over(Window.partitionBy(*group_cols)),
        )
        .filter(F.col("entity").isNotNull())
        .select(
            *group_cols,
            (F.col("place") - 1).alias("rank"),
            "entity",
            "posts",
            "share",
            NEGATIVE,
        )
    )


def trending_entities(
    posts: DataFrame, min_posts: int = 5, min_ratio: float = 3, baseline_days: int = 7
) -> DataFrame:
    """Find days when an entity's post count is at least ``min_ratio`` times its trailing average.

    Days without a full baseline window in the data are excluded.
    """
    window = Window.partitionBy(*ENTITY_KEY).orderBy(F.unix_date("ingest_date"))
    prior_posts = F.coalesce(
        F.sum("posts").over(window.rangeBetween(-baseline_days, -1)), F.lit(0)
    )
    first_date = posts.agg(to_utc_date(F.min("ingest_ts"))).scalar()
    return (
        _entities_with_date(posts)
        .groupBy("ingest_date", *ENTITY_KEY)
        .agg(F.count("*").alias("posts"), count_sentiment(NEGATIVE))
        .withColumn("prior_posts", prior_posts)
        .filter(F.col("ingest_date") >= F.date_add(first_date, baseline_days))
        .filter(F.col("posts") >= min_posts)
        .filter(
            ratio_at_least(
                F.col("posts") * baseline_days, F.col("prior_posts"), min_ratio
            )
        )
        .select("ingest_date", *ENTITY_KEY, "posts", "prior_posts", NEGATIVE)
    )


def _entities_with_date(posts: DataFrame) -> DataFrame:
    return explode_distinct_entities(
        posts, to_utc_date("ingest_ts").alias("ingest_date"), "sentiment"
    )
