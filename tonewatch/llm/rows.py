"""Helpers for reading and preparing input DataFrames, shared by all operators."""

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonewatch.sources.tables import repartition_small_input


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a table of a few small files across the cores; larger tables are not shuffled."""
    # DataFrame.inputFiles() would fetch every path from the JVM; only the first few are needed.
    return repartition_small_input(df, map(unquote, df._jdf.inputFiles()))


def coalesce_empty(column: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def text_digest(column: str) -> Column:
    """Return a 128-bit MD5 digest, wide enough to distinguish billions of texts."""
    return F.unhex(F.md5(coalesce_empty(column)))


def row_key(doc_id: Column, digest: Column) -> Column:
    """Build a non-null join key that distinguishes different texts with the same id."""
    return F.concat(digest, F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def aggregate_for_skew_join(df: DataFrame, key: str, *agg_exprs: Column) -> DataFrame:
    """Aggregate by ``key`` so the result can be joined back to ``df`` even under heavy skew.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle.
    The key is therefore recomputed so that Spark does not reuse the aggregate's partitioning.
    """
    grouped = df.groupBy(F.col(key).alias("grouping"))
    return grouped.agg(F.min(key).alias(key), *agg_exprs).drop("grouping")
