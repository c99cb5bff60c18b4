from collections.abc import Callable
from pathlib import Path

import pytest

from tests.builders import messages
from tonewatch.schemas import MESSAGE_SCHEMA
from tonewatch.sources.files import Location
from tonewatch.sources.store import AppendOnlyTable
from tonewatch.streaming.run import Run


class Inbox(AppendOnlyTable):
    """Streaming message source for tests; each delivery becomes one micro-batch in drain mode."""

    def __init__(self, folder: Location):
        super().__init__(folder, MESSAGE_SCHEMA)

    def deliver(self, *rows: dict) -> None:
        start_offset = 1000 * self.last_part()
        self.append(
            messages(
                *(row | {"msg_offset": n} for n, row in enumerate(rows, start_offset))
            )
        )


@pytest.fixture
def inbox(folder: Location) -> Inbox:
    return Inbox(folder / "inbox")


@pytest.fixture
def second_inbox(folder: Location) -> Inbox:
    return Inbox(folder / "second-inbox")


@pytest.fixture
def crash_before_commit(run: Run) -> Callable[[], None]:
    """Return a function that deletes each query's last commit, so a restart replays that batch."""

    def delete_latest_commits() -> None:
        for commit_dir in Path(run.checkpoint.path).glob("*/commits"):
            latest_commit = max(
                commit_dir.glob("[0-9]*"), key=lambda commit: int(commit.name)
            )
            latest_commit.unlink()
            (commit_dir / f".{latest_commit.name}.crc").unlink(missing_ok=True)

    return delete_latest_commits
