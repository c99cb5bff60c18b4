"""Connected components for mostly star-shaped graphs, such as those linking duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonewatch.llm.rows import aggregate_for_skew_join
from tonewatch.sources.scratch import materialize


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Return (node, root) for non-root nodes, given (node, parent) edges with ``parent < node``.

    In each iteration a node keeps its minimum parent and reassigns its other edges to that parent,
    and every edge is shortcut to its parent's minimum parent. Path lengths halve each time, until
    no edge changes (Liu and Tarjan, "Simple concurrent connected components algorithms", 2022).

    Nothing is grouped by parent alone, and adaptive query execution can split skewed join keys,
    so a single component can safely contain most of the nodes.
    """
    edges = materialize(edges.distinct(), "links")
    while True:
        roots = aggregate_for_skew_join(edges, "node", F.min("parent").alias("root"))
        joined = edges.join(roots, "node").join(
            roots.toDF("parent", "onward"), "parent", "left"
        )
        is_non_min = F.col("parent") != F.col("root")
        ends = F.when(is_non_min, F.col("root")).otherwise(F.col("node")), F.nvl(
            "onward", "parent"
        )
        new_edges = joined.groupBy(
            F.greatest(*ends).alias("node"), F.least(*ends).alias("parent")
        )
        new_edges = new_edges.agg(
            F.bool_or(is_non_min | F.isnotnull("onward")).alias("moved")
        )
        new_edges = materialize(new_edges.filter("node != parent"), "links")
        edges = new_edges.drop("moved")
        if new_edges.filter("moved").isEmpty():
            return edges.withColumnRenamed("parent", "root")
