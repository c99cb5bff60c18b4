import pytest
from pyspark.sql import functions as F

from tests.builders import BASE_TIME, make_df, message, messages
from tests.comparing import collect_rows
from tonewatch.schemas import MESSAGE_KEY
from tonewatch.sources.files import Location
from tonewatch.sources.kafka import KafkaBroker, from_kafka_records, to_kafka_records
from tonewatch.sources.store import AppendOnlyTable

# Dummy broker address and credentials for the tests.
SERVERS = "broker.example:9092"
USER = "reader"
PASSWORD = 'pa"ss\\word'


def test_offsets_are_unique_and_follow_publish_order(broker):
    for value, num_partitions in zip("abc", (3, 1, 3)):
        broker.publish(
            "news", messages(*[message(value)] * 6).repartition(num_partitions)
        )
    published_df = broker.read(["news", "never written"])
    assert published_df.select(*MESSAGE_KEY).distinct().count() == 18
    sorted_rows = published_df.orderBy("msg_offset").collect()
    assert b"".join(row.value for row in sorted_rows) == b"aaaaaabbbbbbcccccc"


def test_publish_does_not_list_or_read_existing_parts(broker, monkeypatch):
    for _ in range(2):
        broker.publish("news", messages(message("old")))
    with monkeypatch.context() as patch:
        patch.delattr(Location, "partition_values")
        patch.delattr(AppendOnlyTable, "read")
        broker.publish("news", messages(message("new")))
    assert broker.read(["news"]).count() == 3


def test_max_files_per_trigger_limits_batch_size(broker, run):
    broker.publish("news", messages(*map(message, "abcdef")).coalesce(1).repartition(3))
    batch_sizes = []
    stream_df = broker.stream(["news"], run.checkpoint, maxFilesPerTrigger="1")
    run.wait(
        [
            run.start(
                "sizes", stream_df, lambda df, batch: batch_sizes.append(df.count())
            )
        ]
    )
    assert batch_sizes == [2, 2, 2]


@pytest.mark.parametrize(
    ("user", "password"), [(None, None), (USER, ""), (None, PASSWORD)]
)
def test_uses_plaintext_when_credentials_are_incomplete(spark, user, password):
    assert KafkaBroker(spark, SERVERS, user, password).connection_options() == {
        "kafka.bootstrap.servers": SERVERS,
        "kafka.security.protocol": "PLAINTEXT",
    }


def test_credentials_use_sasl_ssl_and_password_is_escaped_and_hidden_from_repr(
    spark, monkeypatch
):
    monkeypatch.setenv("KAFKA_BOOTSTRAP_SERVERS", SERVERS)
    monkeypatch.setenv("KAFKA_USERNAME", USER)
    monkeypatch.setenv("KAFKA_PASSWORD", PASSWORD)
    broker = KafkaBroker.from_environment(spark)
    options = broker.connection_options()
    assert options["kafka.security.protocol"] == "SASL_SSL"
    assert options["kafka.sasl.mechanism"] == "PLAIN"
    assert options["kafka.sasl.jaas.config"].endswith(
        r'username="reader" password="pa\"ss\\word";'
    )
    assert "word" not in repr(broker)


def test_source_options_disable_fail_on_data_loss(spark):
    options = KafkaBroker(spark, SERVERS).source_options(["a", "b"], "latest")
    expected = {
        "subscribe": "a,b",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
    }
    assert expected.items() <= options.items()


def test_message_round_trips_through_kafka_record_schema():
    input_df = make_df(
        "value string, headers map<string,string>", [("é", [("origin", "7")])]
    )
    kafka_df = to_kafka_records("news", input_df)
    assert "key" not in kafka_df.columns
    metadata_cols = {
        "offset": F.lit(5),
        "partition": F.lit(1),
        "timestamp": F.lit(BASE_TIME),
    }
    result_df = from_kafka_records(kafka_df.withColumns(metadata_cols))
    assert collect_rows(result_df) == [
        (5, 1, "news", BASE_TIME, BASE_TIME, "é".encode(), [("origin", "7")])
    ]
