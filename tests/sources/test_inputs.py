from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.builders import make_df, write_feed_file, make_story_poll, table
from tests.comparing import assert_same_rows, get_physical_plan
from tonewatch.schemas import FEED_SCHEMAS
from tonewatch.sources.landed import LandedJson
from tonewatch.sources.scratch import materialize, new_scratch_folder
from tonewatch.sources.tables import Tables


@pytest.mark.parametrize("feed", FEED_SCHEMAS)
def test_feed_round_trips_through_json_lines(spark, data_dir, folder, feed):
    requests_df = Tables(spark, data_dir).read(feed)
    requests_df.write.json((folder / feed).path)
    assert_same_rows(LandedJson(spark, folder.path).read(feed), requests_df)


def test_corrupt_lines_are_distinguished_from_failed_requests(spark, folder):
    # Synthetic, deliberately malformed records.
    corrupt_lines = [
        '{"poll_id": 3, "fetched_at": "2024-01-01T00:00:00Z", "ids": [1',
        '{"ids": [1]}',
    ]
    valid_records = [make_story_poll(1, [7, None]), make_story_poll(2, None)]
    write_feed_file(folder.path, "story_polls", *corrupt_lines, *valid_records)
    feeds = LandedJson(spark, folder.path)
    assert_same_rows(feeds.read("story_polls"), table("story_polls", *valid_records))
    corrupt_df = feeds.records("story_polls").select("corrupt_line").dropna()
    assert_same_rows(corrupt_df, [(line,) for line in corrupt_lines])


@pytest.mark.parametrize(("files", "is_shuffled"), [(1, True), (8, False)])
def test_read_repartitions_only_tables_with_few_files(
    spark, folder, files, is_shuffled
):
    text_col = F.sha2(F.col("id").cast("string"), 512).alias("text")
    posts_df = spark.range(20_000, numPartitions=files).select(
        F.col("id").alias("record_id"), text_col
    )
    posts_df.write.parquet((folder / "post_archive.parquet").path)
    result_df = Tables(spark, folder.path).read("post_archive", spread=True)
    assert ("Exchange" in get_physical_plan(result_df)) == is_shuffled
    assert result_df.count() == 20_000


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    output_files = materialize(make_df("n int", [(1,)]), "test").inputFiles()
    assert output_files and all(
        checkpoint_dir.removeprefix("file:") in path for path in output_files
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        sparkContext=cluster_context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert new_scratch_folder(session, "test").path.startswith("hdfs:///shared/")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_folder(
            SimpleNamespace(sparkContext=cluster_context, conf={}), "test"
        )
