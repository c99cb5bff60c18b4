"""Salted joins for skewed join keys.

Adaptive query execution (AQE) splits a skewed partition only if both sides of the join come
directly from a shuffle, so it misses the common case of joining rows to an aggregate on the same
key.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewatch.functions.text import quote_identifier
from tonewatch.sources.scratch import Materializer, materialize

ROWS_PER_TASK_SETTING = "spark.tonewatch.skew.rowsPerTask"
_DEFAULT_ROWS_PER_TASK = 250_000


@dataclass(frozen=True)
class HotKeys:
    """Keys over the per-task row limit, as a (_hash, _shards) table, or None if there are none.

    The table is materialized so Spark knows its size. It is broadcast when small; otherwise it
    is joined directly from a shuffle, which AQE can split.
    """

    table: DataFrame | None

    @classmethod
    def measure(cls, df: DataFrame, keys: Sequence[str]) -> "HotKeys":
        """Detect hot keys by counting rows per key."""
        key_counts = df.groupBy(F.xxhash64(*keys)).count().toDF("_hash", "size")
        return cls._among(key_counts, materialize)

    @classmethod
    def from_sizes(
        cls,
        key_counts: DataFrame,
        keys: Sequence[str],
        count_col: str,
        materializer: Materializer = materialize,
    ) -> "HotKeys":
        """Detect hot keys from the precomputed row counts in ``count_col``."""
        return cls._among(
            key_counts.select(F.xxhash64(*keys), count_col).toDF("_hash", "size"),
            materializer,
        )

    @classmethod
    def _among(cls, key_counts: DataFrame, materializer: Materializer) -> "HotKeys":
        rows_per_task = int(
            key_counts.sparkSession.conf.get(
                ROWS_PER_TASK_SETTING, str(_DEFAULT_ROWS_PER_TASK)
            )
        )
        shard_count = F.ceil(F.sum("size") / rows_per_task).cast("int").alias("_shards")
        table = materializer(
            key_counts.filter(F.col("size") > rows_per_task)
            .groupBy("_hash")
            .agg(shard_count),
            "hot-keys",
        )
        return cls(None if table.isEmpty() else table)

    def join(
        self,
        skewed_df: DataFrame,
        lookup_df: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Join by salting hot keys in ``skewed_df`` and replicating them in ``lookup_df``.

        Supports inner and left joins. The salt is a hash of a row's content and input partition
        ID, which distributes both the rows within a task and identical rows from different tasks.
        Unlike a random salt, it is deterministic across task retries.
        """
        if self.table is None:
            return skewed_df.join(lookup_df, list(keys), how)

        def with_shard(df: DataFrame, shard: Column) -> DataFrame:
            with_shard_counts = df.withColumn("_hash", F.xxhash64(*keys)).join(
                self.table, "_hash", "left"
            )
            return with_shard_counts.withColumn("_shard", shard).drop(
                "_hash", "_shards"
            )

        shard_count = F.nvl("_shards", F.lit(1))
        hashable_cols = (
            quote_identifier(name)
            for name, dtype in skewed_df.dtypes
            if _is_hashable_type(dtype)
        )
        salted_df = skewed_df.withColumn(
            "_shard", F.xxhash64(F.spark_partition_id(), *hashable_cols)
        )
        sharded_df = with_shard(salted_df, F.pmod("_shard", shard_count).cast("int"))
        replicated_df = with_shard(
            lookup_df, F.explode(F.sequence(F.lit(0), shard_count - 1))
        )
        return sharded_df.join(replicated_df, [*keys, "_shard"], how).drop("_shard")


def join_skewed(
    skewed_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Scan the key columns of ``skewed_df`` to detect hot keys, then run a salted join."""
    return HotKeys.measure(skewed_df, keys).join(skewed_df, lookup_df, keys, how)


def _is_hashable_type(dtype: str) -> bool:
    return "map<" not in dtype and "variant" not in dtype
