"""Co-occurrence graph of entities mentioned in the same post."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewatch.functions.measures import NEGATIVE, count_sentiment, ratio_at_least
from tonewatch.operators.entities import valid_mentions
from tonewatch.operators.graph import connected_components, page_rank
from tonewatch.operators.skew import HotKeys
from tonewatch.sources.scratch import materialize


@dataclass(frozen=True)
class MentionNetwork:
    """Graph of ``entities`` (node, posts) and ``links`` (a, b, posts, negative), with a < b."""

    entities: DataFrame
    links: DataFrame

    @classmethod
    def of(cls, posts: DataFrame) -> "MentionNetwork":
        """Build the graph in one pass, using self-pairs to count the posts for each entity.

        Pairs are generated from each post's mention array rather than a self-join, so a hot
        entity's rows grow linearly with its post count and are pre-aggregated before the shuffle.
        """
        mentions = F.sort_array(F.array_distinct(valid_mentions())).alias("named")
        mentions_from_index = F.slice(
            "named", F.col("index") + 1, F.array_size("named")
        )
        pairs = (
            posts.select(mentions, "sentiment")
            .select("*", F.posexplode("named").alias("index", "a"))
            .select("a", F.explode(mentions_from_index).alias("b"), "sentiment")
            .groupBy("a", "b")
            .agg(F.count("*").alias("posts"), count_sentiment(NEGATIVE))
        )
        counts = materialize(pairs, "mention-network")
        entities = counts.filter(F.col("a") == F.col("b")).select(
            F.col("a").alias("node"), "posts"
        )
        return cls(entities, counts.filter(F.col("a") != F.col("b")))

    def comentions(self) -> DataFrame:
        """Return each edge with its Jaccard index: posts with both entities / posts with either."""
        return self._with_either().select(
            *_entity_columns("a", "entity_a", "label_a"),
            *_entity_columns("b", "entity_b", "label_b"),
            "posts",
            NEGATIVE,
            (F.col("posts") / F.col("either")).alias("jaccard"),
        )

    def influence(self) -> DataFrame:
        """Compute PageRank for each non-isolated entity, weighting edges by post count."""
        ranks = page_rank(self.links.select("a", "b", F.col("posts").alias("weight")))
        return ranks.select(
            *_entity_columns("node"), "neighbours", F.col("rank").alias("influence")
        )

    def clusters(self, min_posts: int = 2, min_jaccard: float = 0.05) -> DataFrame:
        """Find connected components of edges meeting both thresholds, labelled by minimum node."""
        meets_min_jaccard = ratio_at_least(F.col("posts"), F.col("either"), min_jaccard)
        edges = self._with_either().filter(
            (F.col("posts") >= min_posts) & meets_min_jaccard
        )
        members = self.entities.join(
            connected_components(edges.select("a", "b")), "node", "left"
        )
        return members.withColumn("component", F.coalesce("component", "node")).select(
            *_entity_columns("node"),
            *_entity_columns("component", "cluster_entity", "cluster_label"),
            F.coalesce("size", F.lit(1)).alias("cluster_size"),
        )

    def _with_either(self) -> DataFrame:
        endpoints = self.links.select(F.explode(F.array("a", "b")).alias("node"))
        hot_keys = HotKeys.measure(endpoints, ["node"])
        edges = self.links
        for side in ("a", "b"):
            edges = hot_keys.join(
                edges, self.entities.toDF(side, f"posts_{side}"), [side]
            )
        return edges.withColumn(
            "either", F.col("posts_a") + F.col("posts_b") - F.col("posts")
        )


def _entity_columns(
    node_col: str, text_alias: str = "entity", label_alias: str = "label"
) -> tuple[Column, Column]:
    return F.col(node_col)["text"].alias(text_alias), F.col(node_col)["label"].alias(
        label_alias
    )
