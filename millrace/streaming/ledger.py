"""An on-disk ledger of processed events, for deduplicating a stream without executor state."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.columns import derive, union_by_name
from millrace.sources.versions import VersionedTable
from millrace.workspace import materialize_with_metrics


class EventLedger:
    """Stores each event's ID, day and any extra ``columns`` in runs sorted by day.

    Duplicates of an event have the same day, however late they arrive, so a batch is checked only
    against the files that cover its days. Each batch adds a run. Compaction is tiered: once
    ``fan_in`` runs each cover the same number of batches, they are merged. Both the run count and
    the write amplification therefore grow logarithmically with the number of batches.
    """

    def __init__(
        self, spark: SparkSession, folder: str, *columns: str, fan_in: int = 8
    ):
        schema = ", ".join(
            ["event_id bigint", "event_day int", *columns, "batch bigint"]
        )
        sort_keys = ["event_day", "event_id"]
        self._table = VersionedTable(
            spark, f"{folder}/ledger", schema, sort_keys, "event_day"
        )
        self._fan_in = fan_in

    def admit(self, events_df: DataFrame, batch_id: int) -> tuple[DataFrame, list[int]]:
        """Record the events not seen in earlier batches, and return them with their distinct days.

        ``events_df`` must not contain duplicates. Replaying a batch after a restart returns the
        same events.
        """
        events_df, metrics = materialize_with_metrics(
            events_df, days="collect_set(event_day)"
        )
        new_df = events_df.join(
            self.before(batch_id, metrics["days"]), "event_id", "left_anti"
        )
        new_df, metrics = materialize_with_metrics(
            new_df, days="collect_set(event_day)"
        )
        if metrics["days"]:
            self.record(new_df, batch_id)
        return new_df, metrics["days"]

    def record(self, new_df: DataFrame, batch_id: int) -> None:
        """Append new events to the ledger, unless their batch is already committed."""
        base = self._table.latest()
        if base.notes.get("batch", -1) >= batch_id:
            return
        # Maps each run ID to the number of batches it covers.
        runs, size = dict(base.notes.get("runs", {})), 1
        while (
            len(tier_runs := [run for run in runs if runs[run] == size]) + 1
            >= self._fan_in
        ):
            size += sum(map(runs.pop, tier_runs))
        files_to_compact = [file for file in base.files if file.run not in runs]
        entries_df = derive(new_df, batch=f"{batch_id}L")
        new_files = self._table.write(
            union_by_name(entries_df, self._table.read(files_to_compact))
        )
        runs |= {file.run: size for file in new_files}
        self._table.commit(base, new_files, files_to_compact, batch=batch_id, runs=runs)

    def before(self, batch_id: int, days: Collection[int]) -> DataFrame:
        """Return the events on ``days`` that were recorded before ``batch_id``."""
        entries_df = self._table.read(self._table.latest().touching(days))
        previous_df = entries_df.where(f"batch < {batch_id}").drop("batch")
        return previous_df.where(F.col("event_day").isin(days))
