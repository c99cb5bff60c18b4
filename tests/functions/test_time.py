from datetime import UTC, date, datetime, timedelta

from pyspark.sql import functions as F

from tests.builders import BASE_TIME, timestamp_at, make_df, make_text_df
from tests.comparing import collect_rows, collect_column
from tonewatch.functions.time import (
    HOUR,
    floor_time,
    parse_created_at,
    parse_utc_timestamp,
    to_utc_date,
    format_utc_timestamp,
)


def test_time_buckets_and_dates_use_utc_regardless_of_session_time_zone():
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 500_000, UTC)
    df = make_df("time timestamp", [(timestamp_at(59, seconds=59),), (before_epoch,)])
    assert collect_rows(
        df.select(format_utc_timestamp(floor_time("time", HOUR)), to_utc_date("time"))
    ) == [
        ("2024-01-01 00:00:00", date(2024, 1, 1)),
        ("1969-12-31 23:00:00", date(1969, 12, 31)),
    ]


def test_parse_created_at_handles_all_source_formats():
    valid_cases = {
        "1704067200": BASE_TIME,
        "2024-01-01T00:00:00Z": BASE_TIME,
        "2024-01-01T05:30:00.25+05:30": BASE_TIME + timedelta(milliseconds=250),
    }
    invalid_inputs = [
        "0",
        "000",
        "",
        "17040672000",
        " 1",
        "1\n",
        "2024-02-30T00:00:00Z",
        "2024-01-01",
    ]
    actual = collect_column(
        make_text_df(*valid_cases, *invalid_inputs), parse_created_at(F.col("text"))
    )
    assert actual == [*valid_cases.values(), *[None] * len(invalid_inputs)]


def test_window_bounds_are_parsed_strictly():
    bounds = make_text_df(
        "2024-01-01 00:05:00", "2024-01-01 24:05:00", "2024-1-1 0:05:00", "soon"
    )
    assert collect_column(bounds, parse_utc_timestamp(F.col("text"))) == [
        timestamp_at(5),
        None,
        None,
        None,
    ]
