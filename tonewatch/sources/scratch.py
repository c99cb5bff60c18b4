"""Working space that outlives any executor: the folder named by ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from tonewatch.sources.files import Location

type Materializer = Callable[[DataFrame, str], DataFrame]


def new_scratch_folder(spark: SparkSession, purpose: str) -> Location:
    """Return a unique path in the cluster's shared checkpoint folder."""
    return (
        Location(spark, _get_checkpoint_dir(spark))
        / f"tonewatch-{purpose}-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back.

    This truncates the lineage, survives executor loss, and gives the optimizer accurate size
    statistics, so the result is broadcast only if it really is small.
    """
    return _written(rows, new_scratch_folder(rows.sparkSession, purpose))


@contextmanager
def temporary_tables(spark: SparkSession, purpose: str) -> Iterator[Materializer]:
    """Yield a function that materializes intermediate results in a new temporary folder.

    The folder is deleted on exit, so DataFrames used after the block must not depend on it.
    """
    folder = new_scratch_folder(spark, purpose).make_folder()
    counter = count()
    try:
        yield lambda rows, step: _written(rows, folder / f"{step}-{next(counter)}")
    finally:
        folder.remove()


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def _written(rows: DataFrame, folder: Location) -> DataFrame:
    rows.write.parquet(folder.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tonewatch-"))
    return sc.getCheckpointDir()
