"""SparkSession creation and configuration."""

import io
import uuid
import zipfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

from tonewatch.sources.scratch import new_scratch_folder

_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Unlike the default INT96, this type has Parquet statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # By default, listing a directory with many partitions launches one task per partition.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    # Recording the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_shipped_app_ids: set[str] = set()


def build_session(
    app_name: str = "tonewatch", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for this library. Results do not depend on these defaults."""
    conf = {**_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply Spark settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def ship_library(spark: SparkSession) -> None:
    """Zip this package and distribute it to the Python workers, once per application.

    Skipped if the package was imported from an archive: it was then submitted with
    ``--py-files``, so the workers already have it.
    """
    package_dir = Path(__file__).parent
    app_id = spark.sparkContext.applicationId
    if app_id in _shipped_app_ids or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(
        zip_buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.write(module_path, module_path.relative_to(package_dir.parent))
    zip_location = (
        new_scratch_folder(spark, "library") / f"tonewatch-{uuid.uuid4().hex}.zip"
    )
    zip_location.write_bytes(zip_buffer.getvalue())
    spark.sparkContext.addPyFile(zip_location.path)
    _shipped_app_ids.add(app_id)
