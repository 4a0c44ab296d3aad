"""Job entry points that run each streaming query against its landing directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from millrace.sources.tables import Tables
from millrace.streaming import orders, scans, waste
from millrace.streaming.runner import InboxStreamSource, stream_table

# Inbox polling interval for a running stream.
LOOK_SECONDS = 30


@dataclass(frozen=True)
class StreamParameters:
    """Landing directory (by default the source's own), files per batch and trigger interval.

    If ``every`` is set, for example to ``"1 minute"``, the stream keeps running. Otherwise it
    processes the data that has arrived since its last run and stops.
    """

    landing: str | None = None
    batch_files: int = 1000
    every: str | None = None

    @property
    def trigger(self) -> dict[str, str]:
        """Keyword arguments for ``DataStreamWriter.trigger``."""
        return {"processingTime": self.every} if self.every else {}


def follow_roll_status(
    tables: Tables, folder: str, parameters: StreamParameters = StreamParameters()
) -> None:
    """Maintain the latest location and length of each roll from the scan log."""
    events_df = _read_source_stream(tables, "floor_events", parameters)
    scans.track_roll_status(events_df, folder, **parameters.trigger).awaitTermination()


def follow_shift_totals(
    tables: Tables, folder: str, parameters: StreamParameters = StreamParameters()
) -> None:
    """Maintain cut counts and total feet per machine and shift from the scan log."""
    events_df = _read_source_stream(tables, "floor_events", parameters)
    scans.track_shift_totals(
        events_df, tables.machines, folder, **parameters.trigger
    ).awaitTermination()


def follow_cut_runs(
    tables: Tables, folder: str, parameters: StreamParameters = StreamParameters()
) -> None:
    """Maintain runs of consecutive cuts with the same parent roll from the scan log."""
    events_df = _read_source_stream(tables, "floor_events", parameters)
    scans.track_cut_runs(events_df, folder, **parameters.trigger).awaitTermination()


def follow_trailing_orders(
    tables: Tables, folder: str, parameters: StreamParameters = StreamParameters()
) -> None:
    """Maintain trailing 26-week totals per style from the order lines."""
    lines_df = _read_source_stream(tables, "order_lines", parameters)
    orders.track_trailing_orders(
        lines_df, folder, **parameters.trigger
    ).awaitTermination()


def follow_weekly_waste(
    tables: Tables, folder: str, parameters: StreamParameters = StreamParameters()
) -> None:
    """Maintain weekly waste totals from the pages in the inbox."""
    root = parameters.landing or tables.inbox_root
    if not root:
        raise ValueError("name the inbox in which the pages arrive")
    source = InboxStreamSource(tables.spark, root, "waste", folder)
    source.announce(parameters.batch_files)
    pages_df = source.stream()
    query = waste.track_weekly_waste(
        pages_df, tables.machines, folder, **parameters.trigger
    )
    try:
        while parameters.every and not query.awaitTermination(LOOK_SECONDS):
            source.announce(parameters.batch_files)
        query.awaitTermination()
    finally:
        query.stop()


def _read_source_stream(
    tables: Tables, name: str, parameters: StreamParameters
) -> DataFrame:
    landing = parameters.landing or tables.path(name)
    return stream_table(tables.spark, name, landing, parameters.batch_files)
