import pytest
from pyspark.sql import functions as F

from tests.builders import make_df
from tests.comparing import assert_same_rows, collect_rows
from tonewatch.sources.store import BatchId, AppendOnlyTable, Table

SCHEMA = "key string, shelf string"


def make_keyed_df(*values: str):
    """Build a DataFrame of (key, shelf) rows from two-character strings such as "ax"."""
    return make_df(SCHEMA, map(tuple, values))


def changes_win(stored, changes):
    return stored.join(changes, "key", "left_anti").unionByName(changes)


def test_append_only_table_ignores_replayed_batch(folder):
    assert AppendOnlyTable(folder, SCHEMA).read().isEmpty()
    for stream, value in (("one", "ax"), ("two", "bx"), ("one", "cx")):
        AppendOnlyTable(folder, SCHEMA).append(make_keyed_df(value), BatchId(stream, 0))
    assert_same_rows(
        AppendOnlyTable(folder, SCHEMA).read(), [("a", "x", 1), ("b", "x", 2)]
    )


def test_append_only_table_detects_parts_from_other_writers(folder):
    reader = AppendOnlyTable(folder, SCHEMA)
    for part in (1, 2):
        AppendOnlyTable(folder, SCHEMA).append(make_keyed_df("ax"))
        assert reader.last_part() == part


def test_failed_write_leaves_table_unchanged(folder):
    table = Table(folder)
    table.replace(make_keyed_df("ax"))
    with pytest.raises(Exception, match="executor lost"):
        table.replace(
            table.read().withColumn(
                "key", F.raise_error("executor lost").cast("string")
            )
        )
    assert collect_rows(table.read()) == [("a", "x")]
    table.replace(table.read().withColumn("key", F.upper("key")))
    assert collect_rows(table.read()) == [("A", "x")]


def test_replace_overwrites_or_clears_only_specified_partitions(folder):
    table = Table(folder, partition_by="shelf")
    table.replace(make_keyed_df("ax", "by", "cz"))
    table.replace(make_keyed_df("dx"), partitions=["x", "y"])
    assert_same_rows(table.read(), make_keyed_df("dx", "cz"))


def test_upsert_moves_rows_and_rewrites_only_affected_partitions(folder):
    table = Table(folder, partition_by="shelf")
    table.upsert(make_keyed_df("ax", "bx", "cz"), ["key"], changes_win)
    unaffected_files = {path for path in table.read().inputFiles() if "shelf=z" in path}
    table.upsert(make_keyed_df("ay", "dy"), ["key"], changes_win)
    assert_same_rows(table.read(), make_keyed_df("ay", "bx", "cz", "dy"))
    assert unaffected_files <= set(table.read().inputFiles())


def test_upsert_merges_only_rows_with_matching_keys(folder):
    def merge(stored, changes):
        assert_same_rows(stored, changes)
        return changes

    table = Table(folder, partition_by="shelf")
    initial_df = make_keyed_df("ax", "bx", "cx", (None, "x"))
    table.replace(initial_df)
    table.upsert(make_keyed_df("ax", (None, "x")), ["key"], merge)
    assert_same_rows(table.read(), initial_df)


def test_writer_deletes_only_its_own_old_versions(folder):
    Table(folder).replace(make_keyed_df("ax"))
    table = Table(folder, versions_kept=2)
    for _ in range(3):
        table.replace(make_keyed_df("bx"))
    assert sorted(folder.partition_values("part")) == ["1", "3", "4"]
    assert table.obsolete_paths() == [
        (folder / "part=1").path,
        (folder / "part=3").path,
    ]


def test_reading_missing_table_raises(folder):
    with pytest.raises(FileNotFoundError):
        Table(folder / "absent").read()
