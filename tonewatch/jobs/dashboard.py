"""Dashboard job that maintains a buffer of recent events and the panels derived from it."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonewatch.operators.dashboard import (
    BUFFER_SIZE,
    LATEST_SHOWN,
    event_fields,
    panels,
    recent_messages,
)
from tonewatch.schemas import ENRICHED_TOPIC, METRICS_TOPIC
from tonewatch.sources.files import Location
from tonewatch.sources.store import Table

DASHBOARD_TOPICS = (ENRICHED_TOPIC, METRICS_TOPIC)

_PANEL_ORDER = ["events", "sources", "labels", "distribution", "by_source"]


@dataclass(frozen=True)
class Dashboard:
    """Stores two small tables under ``folder`` so that page loads do not read the topics."""

    folder: Location

    def refresh(
        self,
        messages: DataFrame,
        buffer_size: int = BUFFER_SIZE,
        shown: int = LATEST_SHOWN,
    ) -> None:
        """Refresh from the last ``buffer_size`` messages, counting posts and metric updates."""
        self.show_buffer(recent_messages(messages, buffer_size, shown))

    def show_buffer(self, buffer: DataFrame) -> None:
        """Overwrite the buffer and panel tables from events numbered by ``get_most_recent``."""
        Table(self.folder / "buffer").replace(buffer)
        Table(self.folder / "panels").replace(panels(self.buffer()))

    def buffer(self) -> DataFrame:
        return Table(self.folder / "buffer").read()

    def latest(self) -> DataFrame:
        """Return the latest buffered events, oldest first."""
        return self.buffer().filter("is_latest").orderBy("position")

    def latest_table(self) -> DataFrame:
        """Return the latest messages, oldest first, pivoted to one column per distinct key."""
        fields = event_fields(self.latest())
        keys = sorted(key for (key,) in fields.select("field").distinct().collect())
        entries = F.collect_list(
            F.struct("field", F.coalesce("text_value", "json_value"))
        )
        rows = fields.groupBy("position").agg(F.map_from_entries(entries).alias("row"))
        return rows.orderBy("position").select(
            *(F.col("row")[key].alias(key) for key in keys)
        )

    def panels(self) -> DataFrame:
        """Return the summary metrics, then each distribution by descending count."""
        panel_order = F.array_position(F.lit(_PANEL_ORDER), F.col("panel"))
        panels_df = Table(self.folder / "panels").read()
        return panels_df.orderBy(panel_order, F.desc("n"), "source", "sentiment")
