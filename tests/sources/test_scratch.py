from pathlib import Path
from urllib.parse import urlparse

import pytest

from tests.comparing import assert_same_rows
from tonewatch.sources.scratch import materialize, temporary_tables


def is_stored(table):
    return all(Path(urlparse(file).path).exists() for file in table.inputFiles())


def test_only_temporary_tables_are_deleted_on_exit(spark):
    existing_df = materialize(spark.range(3), "earlier")
    with temporary_tables(spark, "steps") as write:
        first_df = write(existing_df.filter("id > 0"), "step")
        second_df = write(first_df.filter("id > 1"), "step")
        result_df = materialize(second_df, "result")
    assert list(map(is_stored, [existing_df, first_df, second_df, result_df])) == [
        True,
        False,
        False,
        True,
    ]
    assert_same_rows(result_df, [(2,)])


def test_temporary_tables_are_deleted_on_failure(spark):
    with pytest.raises(ConnectionError), temporary_tables(spark, "steps") as write:
        temp_df = write(spark.range(3), "step")
        raise ConnectionError
    assert not is_stored(temp_df)
