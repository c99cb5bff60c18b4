"""Builders for small input tables. All posts, names, addresses and ids in tests are synthetic."""

import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import Any
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tonewatch.schemas import ENRICHED_TOPIC, MESSAGE_SCHEMA, TABLE_SCHEMAS

BASE_TIME = datetime(2024, 1, 1, tzinfo=UTC)


def timestamp_at(minutes: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return ``BASE_TIME`` plus the given offset."""
    return BASE_TIME + timedelta(minutes=minutes, **timedelta_kwargs)


def make_df(schema: str, rows: Iterable[dict | tuple]) -> DataFrame:
    """Build a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(struct))
    return SparkSession.active().createDataFrame(arrow_table, struct)


def table(name: str, *rows: dict) -> DataFrame:
    return make_df(TABLE_SCHEMAS[name], rows)


def make_text_df(*values: str | None, column: str = "text") -> DataFrame:
    """Build a DataFrame of strings with a row index column ``n``."""
    return make_df(f"n int, {column} string", enumerate(values))


def archive(*posts: dict) -> DataFrame:
    """Build a post archive in the given order, defaulting to distinct comments at ``BASE_TIME``."""
    rows = (
        {"record_id": n, "id": str(n), "source": "youtube", "ingest_ts": BASE_TIME}
        | fields
        for n, fields in enumerate(posts)
    )
    return table("post_archive", *rows)


def mentions(*names: str, label: str = "ORG") -> list[dict]:
    return [{"text": name, "label": label} for name in names]


def message(value: Any, minutes: float = 0, **columns: Any) -> dict:
    """Build a message with ingest and arrival times at ``minutes``. Dicts are encoded as JSON."""
    if isinstance(value, dict):
        value = json.dumps(value)
    payload = value.encode() if isinstance(value, str) else value
    return {
        "value": payload,
        "ingest_ts": timestamp_at(minutes),
        "arrived_at": timestamp_at(minutes),
    } | columns


def make_post(post_id: str, minutes: float = 0, **fields: Any) -> dict:
    """Build a message for a YouTube comment."""
    return message({"id": post_id, "source": "youtube"} | fields, minutes)


def messages(*rows: dict, topic: str = ENRICHED_TOPIC) -> DataFrame:
    """Build a DataFrame of messages, defaulting to consecutive offsets in a single partition."""
    topic_partition = {"topic_name": topic, "msg_partition": 0}
    return make_df(
        MESSAGE_SCHEMA,
        (topic_partition | {"msg_offset": n} | row for n, row in enumerate(rows)),
    )


def make_story_poll(poll_id: int, ids: list | None) -> dict:
    return {"poll_id": poll_id, "fetched_at": timestamp_at(poll_id), "ids": ids}


def make_story_fetch(fetch_id: int, poll_id: int, **item: Any) -> dict:
    return _make_request_metadata(fetch_id, poll_id) | {"item": item or None}


def make_article(url: str | None, title: str | None = "t", **fields: Any) -> dict:
    return {"url": url, "title": title} | fields


def make_headline_poll(
    fetch_id: int,
    articles: list | None,
    category: str = "science",
    language: str = "en",
) -> dict:
    request = _make_request_metadata(fetch_id, poll_id=1) | {
        "category": category,
        "language": language,
    }
    return request | {"response": None if articles is None else {"articles": articles}}


def make_video_search(
    fetch_id: int, poll_id: int, video_ids: list, query: str = "stock market"
) -> dict:
    response = {"items": [{"id": {"videoId": video_id}} for video_id in video_ids]}
    return _make_request_metadata(fetch_id, poll_id) | {
        "search_query": query,
        "response": response,
    }


def make_comment_thread(thread_id: str | None, **comment: Any) -> dict:
    return {"id": thread_id, "snippet": {"topLevelComment": {"snippet": comment}}}


def make_comment_fetch(
    fetch_id: int, poll_id: int, video_id: str, threads: list | None
) -> dict:
    response = None if threads is None else {"items": threads}
    return _make_request_metadata(fetch_id, poll_id) | {
        "video_id": video_id,
        "response": response,
    }


def write_feed_file(base_dir: str, feed: str, *lines: dict | str) -> None:
    """Write a new JSON Lines file to a feed's directory. Strings are written verbatim."""
    target_path = Path(base_dir, feed, f"{uuid4().hex}.json")
    target_path.parent.mkdir(parents=True, exist_ok=True)
    encoded = (
        line if isinstance(line, str) else json.dumps(line, default=datetime.isoformat)
        for line in lines
    )
    # Write to a hidden file and rename it so a running stream never reads a partial file.
    temp_path = target_path.with_name(f"_{target_path.name}")
    temp_path.write_text("".join(f"{line}\n" for line in encoded))
    temp_path.rename(target_path)


def _make_request_metadata(fetch_id: int, poll_id: int) -> dict:
    return {
        "fetch_id": fetch_id,
        "poll_id": poll_id,
        "fetched_at": timestamp_at(fetch_id),
    }
