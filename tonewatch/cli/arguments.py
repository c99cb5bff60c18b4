"""Argument parsing for the CLI subcommands."""

from argparse import ArgumentParser
from datetime import date, timedelta

from tonewatch.cli import commands
from tonewatch.operators.comments import CommentScope
from tonewatch.operators.dashboard import BUFFER_SIZE, LATEST_SHOWN
from tonewatch.operators.headlines import HeadlineScope
from tonewatch.operators.stories import STORIES_PER_POLL
from tonewatch.plans.catalogue import discover_queries
from tonewatch.streaming.windows import WindowConfig

_MODEL_CHOICES = "pretrained[:NAME], list:PATH, learned:PATH or python:MODULE:FUNCTION"


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "tonewatch", description="Sentiment analytics over feeds, on Spark."
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=setting,
        help="a Spark setting as KEY=VALUE",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, *option_groups) in _COMMANDS.items():
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(execute=handler)
        for add_options in option_groups:
            add_options(command)
    return parser


def setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def seconds(text: str) -> timedelta:
    return timedelta(seconds=int(text))


def _add_topic_args(command: ArgumentParser) -> None:
    command.add_argument(
        "--topics",
        help="folder of the topics; without it, Kafka at $KAFKA_BOOTSTRAP_SERVERS",
    )


def _add_feed_args(command: ArgumentParser) -> None:
    command.add_argument(
        "--feeds", required=True, help="folder of the landed responses"
    )
    command.add_argument("--format", choices=commands.FEED_FORMATS, default="json")


def _add_output_args(command: ArgumentParser) -> None:
    command.add_argument("--output", required=True, help="folder to write to")


def _add_archive_args(command: ArgumentParser) -> None:
    command.add_argument(
        "--archive", required=True, help="Parquet file or folder of stored posts"
    )


def _add_run_args(command: ArgumentParser) -> None:
    command.add_argument(
        "--checkpoint", required=True, help="folder for the job's progress"
    )
    trigger_group = command.add_mutually_exclusive_group()
    trigger_group.add_argument(
        "--drain", action="store_true", help="process what is waiting and stop"
    )
    trigger_group.add_argument(
        "--every", type=seconds, help="seconds between looks for new input"
    )


def _add_subscription_args(command: ArgumentParser) -> None:
    _add_topic_args(command)
    command.add_argument(
        "--start",
        choices=["earliest", "latest"],
        default="earliest",
        help="where to begin when the checkpoint is new (default: %(default)s)",
    )
    command.add_argument(
        "--source-option",
        action="append",
        default=[],
        type=setting,
        help="KEY=VALUE for Spark's source, such as maxOffsetsPerTrigger or maxBytesPerTrigger",
    )
    _add_run_args(command)


def _add_collector_args(command: ArgumentParser) -> None:
    _add_feed_args(command)
    _add_topic_args(command)
    command.add_argument(
        "--quarantine", required=True, help="folder for what cannot be used"
    )
    _add_run_args(command)
    _add_preview_args(command)


def _add_preview_args(command: ArgumentParser) -> None:
    command.add_argument(
        "--preview", type=int, default=0, help="posts to log from every batch"
    )


def _add_story_scope_args(command: ArgumentParser) -> None:
    command.add_argument(
        "--limit", type=int, default=STORIES_PER_POLL, help="ids taken per poll"
    )


def _add_headline_scope_args(command: ArgumentParser) -> None:
    command.add_argument("--categories", nargs="+", default=HeadlineScope.categories)
    command.add_argument("--language", default=HeadlineScope.language)
    command.add_argument("--page-size", type=int, default=HeadlineScope.page_size)


def _add_comment_scope_args(command: ArgumentParser) -> None:
    command.add_argument("--searches", nargs="+", default=CommentScope.searches)
    command.add_argument(
        "--videos-per-search", type=int, default=CommentScope.videos_per_search
    )
    command.add_argument(
        "--threads-per-video", type=int, default=CommentScope.threads_per_video
    )


def _add_model_args(command: ArgumentParser) -> None:
    command.add_argument("--sentiment-model", default="pretrained", help=_MODEL_CHOICES)
    command.add_argument(
        "--entity-model", default="pretrained", help=f"none, {_MODEL_CHOICES}"
    )
    command.add_argument(
        "--whole-texts",
        action="store_true",
        help="lift the limit on the length of model inputs",
    )


def _add_timestamp_args(command: ArgumentParser) -> None:
    command.add_argument(
        "--keep-times",
        action="store_true",
        help="keep the raw messages' times (not on Kafka)",
    )


def _add_window_args(command: ArgumentParser) -> None:
    command.add_argument(
        "--window", type=seconds, default=WindowConfig.size, help="in seconds"
    )
    command.add_argument(
        "--lateness", type=seconds, default=WindowConfig.lateness, help="in seconds"
    )
    command.add_argument(
        "--late-output", help="folder for the messages that come too late"
    )
    command.add_argument(
        "--preview", action="store_true", help="print some rows of every batch"
    )


def _add_buffer_args(command: ArgumentParser) -> None:
    command.add_argument(
        "--size", type=int, default=BUFFER_SIZE, help="messages that are counted"
    )
    command.add_argument(
        "--latest", type=int, default=LATEST_SHOWN, help="messages listed"
    )
    command.add_argument(
        "--output", help="folder in which to keep the counted messages"
    )


def _add_require_metrics_args(command: ArgumentParser) -> None:
    command.add_argument(
        "--require-metrics",
        action="store_true",
        help="fail if the analytics topic is empty",
    )


def _add_date_args(command: ArgumentParser) -> None:
    command.add_argument(
        "--days", nargs="+", type=date.fromisoformat, help="by default, all"
    )


def _add_model_type_args(command: ArgumentParser) -> None:
    command.add_argument("model", choices=commands.TRAINING_JOBS)


def _add_query_args(command: ArgumentParser) -> None:
    command.add_argument(
        "name", choices=discover_queries(), metavar="NAME", help="%(choices)s"
    )
    command.add_argument("--tables", required=True, help="folder of the input tables")
    command.add_argument(
        "--output", help="new Parquet folder for all rows; else some are printed"
    )


_COMMANDS = {
    "collect-stories": (
        commands.collect_stories,
        _add_collector_args,
        _add_story_scope_args,
    ),
    "collect-headlines": (
        commands.collect_headlines,
        _add_collector_args,
        _add_headline_scope_args,
    ),
    "collect-comments": (
        commands.collect_comments,
        _add_collector_args,
        _add_comment_scope_args,
    ),
    "enrich": (
        commands.enrich,
        _add_subscription_args,
        _add_model_args,
        _add_timestamp_args,
        _add_preview_args,
    ),
    "windows": (commands.windows, _add_subscription_args, _add_window_args),
    "archive": (commands.archive, _add_subscription_args, _add_output_args),
    "store-metrics": (commands.store_metrics, _add_subscription_args, _add_output_args),
    "dashboard": (commands.dashboard, _add_topic_args, _add_buffer_args),
    "check": (commands.check, _add_topic_args, _add_require_metrics_args),
    "backfill": (commands.backfill, _add_feed_args, _add_output_args, _add_model_args),
    "backfill-metrics": (
        commands.backfill_metrics,
        _add_archive_args,
        _add_output_args,
        _add_date_args,
    ),
    "train": (
        commands.train,
        _add_model_type_args,
        _add_archive_args,
        _add_output_args,
    ),
    "query": (commands.query, _add_query_args),
}
