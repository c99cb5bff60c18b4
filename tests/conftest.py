import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tonewatch.operators.skew import ROWS_PER_TASK_SETTING
from tonewatch.session import build_session, configured
from tonewatch.sources.files import Location
from tonewatch.sources.topics import FolderBroker
from tonewatch.streaming.run import Run


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.master": "local[4]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Results must be in UTC regardless of the session time zone. This zone has a fractional-hour
        # UTC offset and a DST transition within the date range of the test data.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("tests", settings)
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("scratch")))
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def folder(spark: SparkSession, tmp_path) -> Location:
    return Location(spark, str(tmp_path))


@pytest.fixture
def tiny_tasks(spark: SparkSession) -> Iterator[None]:
    """Lower the skew threshold so any key with more than three rows is a hot key."""
    with configured(spark, {ROWS_PER_TASK_SETTING: "3"}):
        yield


@pytest.fixture
def broker(folder: Location) -> FolderBroker:
    return FolderBroker(folder / "topics")


@pytest.fixture
def run(folder: Location) -> Run:
    """Return a run that drains available input. Reusing it restarts from the same checkpoint."""
    return Run(folder / "checkpoint", drain=True)
