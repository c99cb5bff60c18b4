import pytest
from pyspark.sql import functions as F

from tests.builders import make_df
from tests.comparing import assert_same_rows, collect_column
from tonewatch.operators.skew import HotKeys, join_skewed
from tonewatch.session import configured

pytestmark = pytest.mark.usefixtures("tiny_tasks")


@pytest.fixture
def many():
    return make_df(
        "key string", [("hot",)] * 40 + [(None,)] * 5 + [("cold",), ("lone",)]
    )


@pytest.fixture
def one():
    return make_df(
        "key string, total int", [("hot", 1), ("cold", 2), ("unused", 3), (None, 4)]
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_regular_join(many, one, how):
    assert collect_column(
        HotKeys.measure(many, ["key"]).table, "_shards", "_shards"
    ) == [2, 14]
    assert_same_rows(join_skewed(many, one, ["key"], how), many.join(one, "key", how))


@pytest.mark.parametrize(
    "arrange",
    [
        lambda df: df.repartition(8),
        lambda df: df.repartition(1).withColumn("n", F.monotonically_increasing_id()),
    ],
    ids=["identical rows of several tasks", "different rows of one task"],
)
def test_hot_key_is_distributed_across_partitions(spark, many, one, arrange):
    shuffle_join_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "8",
    }
    with configured(spark, shuffle_join_conf):
        joined_df = join_skewed(
            arrange(many).withColumn("unhashable", F.create_map()), one, ["key"]
        )
        partition_sizes = (
            joined_df.withColumn("task", F.spark_partition_id()).groupBy("task").count()
        )
        assert partition_sizes.agg(F.max("count")).first()[0] <= 22


def test_hot_keys_from_precomputed_counts_match_measured_hot_keys(many):
    key_counts = many.groupBy("key").count()
    precomputed = HotKeys.from_sizes(key_counts, ["key"], "count")
    measured = HotKeys.measure(many, ["key"])
    assert_same_rows(precomputed.table, measured.table)


def test_salts_large_number_of_hot_keys(spark):
    fact_df = spark.range(10_000).withColumn("key", F.col("id") % 2500)
    lookup_df = spark.range(2500).toDF("key")
    hot_keys = HotKeys.measure(fact_df, ["key"])
    assert collect_column(hot_keys.table, "_shards", "_shards") == [2] * 2500
    assert_same_rows(
        hot_keys.join(fact_df, lookup_df, ["key"]), fact_df.join(lookup_df, "key")
    )


def test_key_hash_collisions_do_not_duplicate_rows():
    key_counts = make_df("a int, b int, size int", [(1, None, 9), (None, 1, 9)])
    keys_df = key_counts.drop("size")
    joined_df = HotKeys.from_sizes(key_counts, ["a", "b"], "size").join(
        keys_df, key_counts, ["a", "b"], "left"
    )
    assert_same_rows(joined_df, [(1, None, None), (None, 1, None)])
