"""Roll genealogy and incremental roll activity feeds."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.dates import (
    start_of_day,
    serial_between,
    serial_to_date,
    get_week_start_date,
    week_start,
)
from millrace.functions.units import inches_to_feet, total_inches
from millrace.model import DEFAULT_TODAY
from millrace.operators.aggregates import per_key, summarize
from millrace.operators.columns import conform_to_schema, derive, empty_table, project
from millrace.operators.graph import trace_roots
from millrace.sources import filesystem
from millrace.sources.progress import FileProgress
from millrace.sources.tables import Tables
from millrace.workspace import materialize_with_metrics

ACTIVITY_SCHEMA = """
    event_id bigint, feed string, event_date date, code string, roll string, parent_roll string,
    machine string, user_code string, length_ft double, location string, warehouse string,
    style string"""


def trace_roll_genealogy(cuts: DataFrame) -> DataFrame:
    """Trace every cut piece back to its ``root_roll``. A roll's first cut determines its parent.

    Misread tags can create cycles. Rolls in or descended from a cycle are ``looped`` and have no root.
    """
    valid_cuts = cuts.where("roll <> '' AND parent_roll <> '' AND roll <> parent_roll")
    edges = summarize(
        derive(valid_cuts, node="roll"),
        ["node"],
        parent="min_by(parent_roll, event_id)",
    )
    with_roots = trace_roots(edges)
    family_sizes = per_key(
        with_roots.where("root IS NOT NULL"), ["root"], family_size="count(*)"
    )
    return project(
        with_roots.join(family_sizes, "root", "left"),
        roll="node",
        parent_roll="parent",
        root_roll="root",
        depth="depth::int",
        family_size="family_size",
        looped="root IS NULL",
    )


def get_activity_since_watermark(log: DataFrame, watermark: date) -> DataFrame:
    """Classify the events since the watermark into four feeds.

    Measurements and waste are included on or after the watermark date. Location moves and other
    process steps are included only after that date, and only if their weight is zero.
    """
    recent_events = log.where(serial_between("event_day", watermark))
    recent_events = derive(recent_events, event_date=serial_to_date("event_day"))
    code = F.col("code")
    fallback_feed = F.when(code == "LOC", "location").otherwise("process")
    feed = F.when(code == "MSR", "measurement").when(code == "WASTE", "waste")
    feed = feed.when(
        (F.col("lbs") == 0) & (F.col("event_date") > watermark), fallback_feed
    )
    classified = derive(
        recent_events,
        feed=feed,
        length_ft=inches_to_feet(total_inches("feet", "inches")),
    )
    return conform_to_schema(
        classified.where("feed IS NOT NULL"), ACTIVITY_SCHEMA
    ).distinct()


@dataclass(frozen=True)
class FeedParameters:
    """``first_mark`` is the initial watermark. Each run advances the watermark to ``overlap_days``
    before ``today``, so the next run still picks up late-arriving events."""

    today: date = DEFAULT_TODAY
    first_mark: date = date(2025, 10, 31)
    overlap_days: int = 31


class ActivityFeeds:
    """The four activity feeds and their watermark, persisted in a folder between runs.

    Runs are idempotent: each appends only events not already in the feeds, then advances the
    watermark. Overlapping runs add no duplicates, and an interrupted run is safe to retry. Feeds
    are partitioned by week, and a run reads only the partitions it can overlap. The watermark never
    decreases, so a run reads only new log files and those with events posted since the last run.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._feeds = f"{folder}/feeds"
        self._marks = f"{folder}/marks"
        self._missed = f"{folder}/missed"
        self._files = f"{folder}/files"

    def mark(self) -> date | None:
        """Return the watermark. It is stored as the name of an empty file, so writes are atomic."""
        file_names = filesystem.list_names(self._spark, self._marks)
        return date.fromisoformat(file_names[-1]) if file_names else None

    def read(self, since: date | None = None) -> DataFrame:
        """Read events from all feeds, optionally starting at the week that contains ``since``."""
        partition_paths = [
            f"{self._feeds}/{feed_dir}/{week_dir}"
            for feed_dir in filesystem.list_names(self._spark, self._feeds)
            if feed_dir.startswith("feed=")
            for week_dir in filesystem.list_names(
                self._spark, f"{self._feeds}/{feed_dir}"
            )
            if week_dir >= f"week={get_week_start_date(since) if since else ''}"
        ]
        return self._load(self._feeds, partition_paths)

    def missed(self) -> DataFrame:
        """Return events left out of the feeds because they arrived after the watermark passed their date."""
        paths = [self._missed] if filesystem.exists(self._spark, self._missed) else []
        return self._load(self._missed, paths).distinct()

    def extract(self, tables: Tables, parameters: FeedParameters) -> int:
        """Append the events since the watermark to the feeds, then advance the watermark.

        Return the number of :meth:`missed` events among those posted since the last run date.
        """
        watermark = self.mark() or parameters.first_mark
        overlap = timedelta(parameters.overlap_days)
        last_run = start_of_day(watermark + overlap)
        should_reprocess = F.col("posted") >= last_run
        progress_schema = "posted timestamp_ntz"
        progress = FileProgress(
            tables, "floor_events", self._files, progress_schema, should_reprocess
        )
        log = progress.unread.floor_events()
        new_events = get_activity_since_watermark(log, watermark).join(
            self.read(watermark), "event_id", "left_anti"
        )
        rebalanced = derive(new_events, week=week_start("event_date")).hint(
            "rebalance", "feed", "week"
        )
        rebalanced.write.mode("append").partitionBy("feed", "week").parquet(self._feeds)
        missed_count = 0
        if watermark > parameters.first_mark:
            recently_posted = log.where(F.col("posted_at") >= last_run)
            late_events = recently_posted.where(
                serial_between("event_day", last=watermark)
            )
            missed_count = self._set_aside(
                get_activity_since_watermark(late_events, parameters.first_mark)
            )
        filesystem.write_text(
            self._spark, f"{self._marks}/{max(watermark, parameters.today - overlap)}"
        )
        progress.record(summarize(log, ["file"], posted="max(posted_at)"))
        return missed_count

    def _set_aside(self, late_events: DataFrame) -> int:
        late_events, metrics = materialize_with_metrics(
            late_events, earliest="min(event_date)"
        )
        if not metrics["earliest"]:
            return 0
        missed_events = late_events.join(
            self.read(metrics["earliest"]), "event_id", "left_anti"
        )
        missed_events, metrics = materialize_with_metrics(
            missed_events, events="count(*)"
        )
        missed_events.write.mode("append").parquet(self._missed)
        return metrics["events"]

    def _load(self, base_path: str, paths: list[str]) -> DataFrame:
        if not paths:
            return empty_table(self._spark, ACTIVITY_SCHEMA)
        reader = self._spark.read.schema(ACTIVITY_SCHEMA).option("basePath", base_path)
        return conform_to_schema(reader.parquet(*paths), ACTIVITY_SCHEMA)
