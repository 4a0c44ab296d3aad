"""Proportionate-fair (Pfair) scheduling (Baruah et al., 1996) for streams of blocks.

Block j (0-based) of a stream with weight w is released at slot floor(j / w) and is due before slot
ceil((j + 1) / w). Each slot goes to the released block with the earliest deadline. After any t
slots, each stream's allocation differs from w * t by less than one block.

Logically this is a single priority queue over all blocks. It is distributed so that no task sees
all blocks, all slots or all streams, while matching the result of a sequential pass:

1. Blocks are range-partitioned into *bands* by deadline, and time into *stretches* by release.
2. A band waits only for earlier bands, so the backlog of the first k bands is that of a simple
   queue. A running maximum over per-stretch summaries gives the backlog entering the next stretch.
3. Each stretch uses those backlogs to allocate its slots to bands.
4. Each band assigns its allocated slots to its own blocks.
"""

import heapq
import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from millrace.llm.words import concat_ranges
from millrace.operators.aggregates import summarize
from millrace.operators.columns import derive, project, union_by_name
from millrace.operators.ranking import assign_range_buckets
from millrace.shipping import ship_package
from millrace.workspace import materialize_with_metrics

# Sentinel that sorts after every real slot and stretch.
_MAX_SLOT = 1 << 62
_RUNS_SCHEMA = pa.schema(
    {"band": pa.int32(), "start": pa.int64(), "length": pa.int64()}
)


def add_scheduling_windows(blocks: DataFrame, period: int) -> DataFrame:
    """Return each ``stream`` and ``block`` with its integer ``release`` and ``deadline``.

    A stream's weight is ``share / period``. Blocks due after 2**62 slots are dropped.
    """
    period_literal = f"{period}BD"
    return project(
        blocks.where(f"(block + 1D) * {period}D / share < {_MAX_SLOT}"),
        "stream",
        "block",
        release=f"block * {period_literal} DIV share",
        deadline=f"((block + 1) * {period_literal} - 1) DIV share + 1",
    )


def earliest_deadline_first(blocks: DataFrame, slots_per_task: int) -> DataFrame:
    """Add each block's ``slot``. Ties go to the stream that sorts first."""
    ship_package(blocks.sparkSession)
    blocks, metrics = materialize_with_metrics(blocks, n="count(*)")
    n_buckets = max(math.ceil(metrics["n"] / slots_per_task), 1)
    banded = assign_range_buckets(blocks, ["deadline", "stream"], "band", n_buckets)
    arrivals = summarize(banded, ["release", "band"], n="count(*)")
    arrivals = assign_range_buckets(arrivals, ["release"], "stretch", n_buckets)
    pending = union_by_name(arrivals, _compute_backlogs(arrivals))
    runs = pending.groupBy("stretch").applyInArrow(
        _build_runs_table, "band int, start long, length long"
    )
    ranked = derive(
        banded, turn="row_number() OVER (PARTITION BY band ORDER BY deadline, stream)"
    )
    cogrouped = ranked.groupBy("band").cogroup(runs.groupBy("band"))
    return cogrouped.applyInArrow(_assign_slots, derive(blocks, slot="release").schema)


def _compute_backlogs(arrivals: DataFrame) -> DataFrame:
    """Return each band's backlog at the end of each stretch as arrivals for the next stretch."""
    n_bands = arrivals.selectExpr("coalesce(max(band), 0) + 1").first()[0]

    def summarize_stretch(stretch: pa.Table) -> pa.Table:
        end_slot = stretch["release"].to_numpy().max()
        backlog = _schedule_arrivals(stretch, end_slot)[1]
        arrival_counts = np.zeros(n_bands, np.int64)
        np.add.at(arrival_counts, stretch["band"].to_numpy(), stretch["n"].to_numpy())
        return pa.table(
            {
                "stretch": pa.repeat(stretch["stretch"][0], n_bands),
                "release": np.full(n_bands, end_slot),
                "band": np.arange(n_bands, dtype=np.int32),
                "arrived": arrival_counts.cumsum(),
                "left_alone": np.cumsum([backlog[band] for band in range(n_bands)]),
            }
        )

    # These counts are cumulative: each band includes all earlier bands.
    schema = "stretch int, release long, band int, arrived long, left_alone long"
    summaries = arrivals.groupBy("stretch").applyInArrow(summarize_stretch, schema)
    band_window = "OVER (PARTITION BY band ORDER BY stretch)"
    with_surplus = derive(summaries, surplus=f"sum(arrived) {band_window} - release")
    carryover = project(
        with_surplus,
        "release",
        "band",
        backlog=f"surplus + max(left_alone - surplus) {band_window}",
        stretch=f"coalesce(lead(stretch) {band_window}, {_MAX_SLOT})",
    )
    band_backlog_expr = (
        "backlog - lag(backlog, 1, 0) OVER (PARTITION BY stretch ORDER BY band)"
    )
    return project(carryover, "stretch", "release", "band", n=band_backlog_expr).where(
        "n > 0"
    )


def _build_runs_table(stretch: pa.Table) -> pa.Table:
    is_final = stretch["stretch"][0].as_py() == _MAX_SLOT
    runs, _ = _schedule_arrivals(
        stretch, _MAX_SLOT if is_final else stretch["release"].to_numpy().max()
    )
    return (
        pa.table(list(map(list, zip(*runs))), schema=_RUNS_SCHEMA)
        if runs
        else _RUNS_SCHEMA.empty_table()
    )


def _schedule_arrivals(
    arrivals: pa.Table, end_slot: int
) -> tuple[list[tuple[int, int, int]], Counter]:
    """Return the (band, start, length) slot runs before ``end_slot`` and the remaining backlog."""
    events = sorted(
        zip(*(arrivals[name].to_pylist() for name in ("release", "band", "n")))
    )
    runs, backlog, band_heap = [], Counter(), []
    for (slot, band, n), (next_release, *_) in zip(events, [*events[1:], (end_slot,)]):
        if not backlog[band]:
            heapq.heappush(band_heap, band)
        backlog[band] += n
        while band_heap and slot < next_release:
            length = min(backlog[band_heap[0]], next_release - slot)
            runs.append((band_heap[0], slot, length))
            slot += length
            backlog[band_heap[0]] -= length
            if not backlog[band_heap[0]]:
                heapq.heappop(band_heap)
    return runs, backlog


def _assign_slots(band: pa.Table, runs: pa.Table) -> pa.Table:
    band = band.sort_by("turn").drop_columns(["band", "turn"])
    runs = runs.sort_by("start")
    unreleased = sorted(
        zip(band["release"].to_pylist(), range(len(band))), reverse=True
    )
    ready_heap = []
    slots = np.empty(len(band), np.int64)
    for slot in concat_ranges(
        runs["start"].to_numpy(), runs["length"].to_numpy()
    ).tolist():
        while unreleased and unreleased[-1][0] <= slot:
            heapq.heappush(ready_heap, unreleased.pop()[1])
        slots[heapq.heappop(ready_heap)] = slot
    return band.append_column("slot", pa.array(slots))
