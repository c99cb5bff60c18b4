"""Parquet tables with atomic commits and idempotent micro-batch writes.

Each write goes to a hidden staging folder and is committed by renaming it to ``part=N``. Readers
never see partial writes and nothing is overwritten, so a job can read the table it is replacing
and can be interrupted at any point. Like Spark's streaming checkpoints, this requires a file
system with atomic renames and a single writer per table.
"""

import uuid
from collections import deque
from collections.abc import Callable, Collection, Mapping, Sequence
from contextlib import ExitStack
from datetime import date
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tonewatch.sources.files import Location

PART = "part"
OUTDATED = "outdated"
_METADATA_FILE = "_notes.json"


class BatchId(NamedTuple):
    """Identifies a micro-batch across restarts, so that sinks can skip replays."""

    stream: str
    number: int


class _PartStore:
    """Stores numbered parts, each with a metadata file that is carried forward to the next."""

    def __init__(self, folder: Location):
        self.folder = folder

    @property
    def spark(self) -> SparkSession:
        return self.folder.spark

    def last_part(self) -> int:
        """Return the latest part number (1-based), or 0 if nothing has been committed."""
        return max(map(int, self.folder.partition_values(PART)), default=0)

    def exists(self) -> bool:
        return self.last_part() > 0

    def notes(self) -> dict[str, Any]:
        """Return the commit metadata as of the latest part."""
        return self._notes_of(self.last_part())

    def has(self, batch: BatchId | None) -> bool:
        """Return whether this micro-batch has already been committed."""
        if batch is None:
            return False
        return self.notes().get("batches", {}).get(batch.stream, -1) >= batch.number

    def _part(self, number: int) -> Location:
        return self.folder / f"{PART}={number}"

    def _notes_of(self, part: int) -> dict[str, Any]:
        return (self._part(part) / _METADATA_FILE).read_json() if part else {}

    def _stage(self, df: DataFrame, *partition_by: str) -> Location:
        staging_dir = self.folder / f"_staged-{uuid.uuid4().hex}"
        df.write.partitionBy(*partition_by).parquet(staging_dir.path)
        return staging_dir

    def _commit(
        self, staging_dir: Location, notes: Mapping[str, Any], batch: BatchId | None
    ) -> int:
        previous_part = self.last_part()
        notes = {**self._notes_of(previous_part), **notes}
        if batch is not None:
            notes["batches"] = {**notes.get("batches", {}), batch.stream: batch.number}
        (staging_dir / _METADATA_FILE).write_json(notes)
        staging_dir.move_to(self._part(previous_part + 1))
        return previous_part + 1


class AppendOnlyTable(_PartStore):
    """An append-only table. Batch reads include each row's ``part`` number."""

    def __init__(self, folder: Location, schema: str | StructType):
        super().__init__(folder)
        self._schema = (
            f"{schema if isinstance(schema, str) else schema.toDDL()}, {PART} int"
        )
        self._last_seen = 0

    def last_part(self) -> int:
        """Return the latest part number, probing forward from the cached value.

        Streams add a part per micro-batch, so listing the folder each time would be expensive.
        """
        latest_part = self._last_seen or super().last_part()
        while self._part(latest_part + 1).exists():
            latest_part += 1
        self._last_seen = latest_part
        return latest_part

    def append(
        self,
        df: DataFrame,
        batch: BatchId | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Append ``df`` as a new part, unless the micro-batch has already been committed."""
        if not self.has(batch):
            self._commit(self._stage(df), notes or {}, batch)

    def read(self) -> DataFrame:
        if not self.exists():
            return self.spark.createDataFrame([], self._schema).limit(0)
        return self.spark.read.schema(self._schema).parquet(self.folder.path)

    def stream(self, after_part: int = 0, **options: str) -> DataFrame:
        """Stream the parts after ``after_part``, skipping any deleted by retention."""
        reader = self.spark.readStream.schema(self._schema).option(
            "ignoreMissingFiles", "true"
        )
        df = reader.options(**options).parquet(self.folder.make_folder().path)
        return df.filter(F.col(PART) > after_part).drop(PART)


class Table(_PartStore):
    """A versioned table that supports full and partition-level overwrites.

    ``partition_by`` names a column of dates or path-safe strings. Each task writes one file per
    partition it has rows for. With hundreds of partitions, set ``rebalance`` to write fewer,
    larger files at the cost of a shuffle.

    A long-running job deletes the versions it wrote once they have been obsolete for
    ``versions_kept`` writes. Versions from earlier runs are kept; ``obsolete_paths`` lists them.
    """

    def __init__(
        self,
        folder: Location,
        partition_by: str | None = None,
        rebalance: bool = False,
        versions_kept: int = 20,
    ):
        super().__init__(folder)
        self.partition_by = partition_by
        self._rebalance = rebalance
        self._written: set[int] = set()
        self._recently_live: deque[set[int]] = deque(maxlen=versions_kept)

    def read(self, since_part: int = 0) -> DataFrame:
        """Return a snapshot of the live partitions written in ``since_part`` or later."""
        notes = self.notes()
        if not notes:
            raise FileNotFoundError(f"no table has been written to {self.folder.path}")
        schema = StructType.fromJson(notes["schema"])
        live_parts = notes["live"].items()
        paths = [
            (self._part(part) / name).path
            for name, part in live_parts
            if part >= since_part
        ]
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", self.folder.path)
        return reader.parquet(*paths).select(*schema.names)

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[date | str] | None = None,
        batch: BatchId | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Overwrite the given partitions with ``df``, or the whole table by default."""
        if self.has(batch):
            return
        if self.partition_by is None:
            staging_dir = self._stage(df)
            partition_dirs = [""]
        else:
            output_df = (
                df.hint("rebalance", self.partition_by) if self._rebalance else df
            )
            staging_dir = self._stage(output_df, self.partition_by)
            partition_dirs = self._folder_names(
                staging_dir.partition_values(self.partition_by)
            )
        live_parts = {} if partitions is None else self.notes().get("live", {})
        for replaced_dir in self._folder_names(partitions or ()):
            live_parts.pop(replaced_dir, None)
        live_parts |= dict.fromkeys(partition_dirs, self.last_part() + 1)
        notes = {**(notes or {}), "schema": df.schema.jsonValue(), "live": live_parts}
        self._retire_old_versions(
            self._commit(staging_dir, notes, batch), live_parts.values()
        )

    def upsert(
        self,
        updates: DataFrame,
        keys: Sequence[str],
        merge: Callable[[DataFrame, DataFrame], DataFrame],
        batch: BatchId | None = None,
        notes: Mapping[str, Any] | None = None,
        compare: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
    ) -> None:
        """Upsert ``updates`` (one row per key), rewriting only the affected partitions.

        ``merge(matched, updates)`` receives only the existing rows whose key is in ``updates``;
        the rest are copied unchanged. If the partition column is not in ``keys``, rows can move
        between partitions, so the table is also scanned for matching keys.

        If rows are always kept or replaced in full, ``compare(target, updates)`` can decide which
        during that scan, saving a pass over the affected partitions. It must return the keys,
        partition and ``OUTDATED`` flag of each matched row. Unflagged rows are copied unchanged;
        ``merge`` receives the output of ``compare`` as ``matched`` and must exclude their keys.
        """
        if self.has(batch) or not self.exists():
            self.replace(updates, batch=batch, notes=notes)
            return
        target = self.read()
        with ExitStack() as cleanup:
            updates.persist()
            cleanup.callback(updates.unpersist)
            if compare is None:
                matched, replaced = (
                    _null_safe_join(target, updates, keys, "left_semi"),
                    updates,
                )
            else:
                matched = compare(target, updates).persist()
                cleanup.callback(matched.unpersist)
                replaced = matched.filter(OUTDATED)
            # Run these sequentially, or both would compute the updates before they are cached.
            partitions = self._partitions_of(updates)
            if self.partition_by not in keys:
                partitions |= self._partitions_of(matched)
            is_affected = F.col(self.partition_by).isin(partitions)
            merged = merge(matched.filter(is_affected), updates)
            unchanged = _null_safe_join(
                target.filter(is_affected), replaced, keys, "left_anti"
            )
            self.replace(
                unchanged.union(merged.select(*target.columns)),
                partitions,
                batch,
                notes,
            )

    def obsolete_paths(self) -> list[str]:
        """Return the paths of parts with no live rows, for a retention policy to delete."""
        retained_parts = {self.last_part(), *self.notes().get("live", {}).values()}
        parts = sorted(map(int, self.folder.partition_values(PART)))
        return [self._part(part).path for part in parts if part not in retained_parts]

    def _partitions_of(self, df: DataFrame) -> set[date | str]:
        observation = Observation()
        values = F.collect_set(self.partition_by).alias("values")
        observed_df = df.select(self.partition_by).observe(observation, values)
        observed_df.write.format("noop").mode("append").save()
        return set(observation.get["values"])

    def _folder_names(self, partitions: Collection[date | str]) -> list[str]:
        return [f"{self.partition_by}={value}" for value in partitions]

    def _retire_old_versions(
        self, latest_part: int, live_parts: Collection[int]
    ) -> None:
        self._written.add(latest_part)
        self._recently_live.append({latest_part, *live_parts})
        for part in self._written.difference(*self._recently_live):
            self._part(part).remove()
            self._written.remove(part)


def _null_safe_join(
    df: DataFrame, updates: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Semi- or anti-join ``df`` to ``updates`` using null-safe equality on ``keys``."""
    update_keys = updates.select(*(F.col(key).alias(f"_changed_{key}") for key in keys))
    join_condition = [F.col(key).eqNullSafe(F.col(f"_changed_{key}")) for key in keys]
    return df.join(update_keys, join_condition, how)
