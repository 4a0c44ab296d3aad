import math
import random
from collections import Counter
from fractions import Fraction
from itertools import count

import pytest

from millrace.llm.pfair import earliest_deadline_first, add_scheduling_windows

BLOCK_SCHEMA = "stream int, share long, block long"


def reference_schedule(shares: dict, n_blocks: dict) -> dict[tuple, int]:
    """Map each (stream, block) to its slot using brute-force earliest-deadline-first scheduling."""
    weights = {
        stream: Fraction(share, sum(shares.values()))
        for stream, share in shares.items()
    }
    n_scheduled, slots = Counter(), {}
    for slot in count():
        if len(slots) == sum(n_blocks.values()):
            return slots
        ready = [
            (math.ceil((n_scheduled[stream] + 1) / weight), stream)
            for stream, weight in weights.items()
            if n_scheduled[stream] < n_blocks[stream]
            and math.floor(n_scheduled[stream] / weight) <= slot
        ]
        if ready:
            _, stream = min(ready)
            slots[stream, n_scheduled[stream]] = slot
            n_scheduled[stream] += 1


def run_scheduler(spark, shares: dict, n_blocks: dict, slots_per_task: int) -> list:
    rows = [
        (s, share, block) for s, share in shares.items() for block in range(n_blocks[s])
    ]
    blocks = add_scheduling_windows(
        spark.createDataFrame(rows, BLOCK_SCHEMA), sum(shares.values())
    )
    return earliest_deadline_first(blocks, slots_per_task).orderBy("slot").collect()


@pytest.mark.parametrize("seed, slots_per_task", [(0, 10**6), (1, 7), (2, 20), (3, 50)])
def test_absolute_lag_stays_below_one_block(spark, seed, slots_per_task):
    rng = random.Random(seed)
    shares = dict(enumerate(rng.choices([1, 1, 1, 2, 3, 5, 17, 61], k=30)))
    period = sum(shares.values())
    n_scheduled = Counter()
    rows = run_scheduler(spark, shares, shares, slots_per_task)
    for slot, row in enumerate(rows):
        assert (
            row.release <= row.slot == slot < row.deadline
            and row.block == n_scheduled[row.stream]
        )
        n_scheduled[row.stream] += 1
        assert all(
            abs(n_scheduled[s] - Fraction(n * (slot + 1), period)) < 1
            for s, n in shares.items()
        )
    assert {(row.stream, row.block): row.slot for row in rows} == reference_schedule(
        shares, shares
    )


@pytest.mark.parametrize("seed", range(3))
def test_streams_shorter_or_longer_than_their_share_match_reference(spark, seed):
    rng = random.Random(seed)
    shares = {stream: rng.randint(1, 40) for stream in range(12)}
    n_blocks = {stream: rng.randint(0, 30) for stream in shares}
    rows = run_scheduler(spark, shares, n_blocks, slots_per_task=9)
    assert {(row.stream, row.block): row.slot for row in rows} == reference_schedule(
        shares, n_blocks
    )


def test_scheduling_windows_are_exact_at_large_offsets(spark):
    shares = [7_000_000_000_003, 2_999_999_999_989, 10_000_000_019, 1]
    start = 6_543_210_987_654
    period = sum(shares)
    rows = [
        (s, n, n * start // period + j) for s, n in enumerate(shares) for j in range(50)
    ]
    blocks = add_scheduling_windows(spark.createDataFrame(rows, BLOCK_SCHEMA), period)
    scheduled = earliest_deadline_first(blocks, 16).collect()
    assert len({row.slot for row in scheduled}) == len(rows)
    for row in scheduled:
        weight = Fraction(shares[row.stream], period)
        assert math.floor(row.block / weight) == row.release <= row.slot
        assert math.ceil((row.block + 1) / weight) == row.deadline > row.slot
