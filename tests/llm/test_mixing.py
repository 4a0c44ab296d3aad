from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from millrace.llm.mixing import (
    BlockSizing,
    build_fixed_targets,
    mix_sources,
    schedule_sources,
    build_tempered_targets,
)
from tests.llm.test_pfair import reference_schedule

SCHEMA = "doc_id long, text string, source string"


def make_documents_by_source(spark, sizes: dict[str | None, int]):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return spark.createDataFrame(
        [(i, f"text {i}", s) for i, s in enumerate(sources)], SCHEMA
    )


def test_schedule_preserves_weights_across_tasks(spark, many_partitions):
    weights = {"web": 0.5, "books": 0.3, None: 0.2}
    docs = make_documents_by_source(
        spark, {"web": 4000, "books": 1500, None: 1000, "unwanted": 5}
    )
    targets = build_fixed_targets(spark, weights, 5000)
    rows = schedule_sources(
        docs, targets, BlockSizing(size=2), slots_per_task=333
    ).collect()
    assert sorted(row.doc_id for row in rows) == list(range(6505))
    assert {(row.slot, row.in_mix) for row in rows if row.source == "unwanted"} == {
        (None, False)
    }
    mix = sorted((row for row in rows if row.in_mix), key=lambda row: row.position)
    assert [row.position for row in mix] == list(range(5000))
    counts = Counter()
    for row in mix:
        counts[row.source] += 1
        assert (
            row.release <= row.slot < row.deadline and row.weight == weights[row.source]
        )
        assert all(
            abs(counts[s] - w * (row.position + 1)) < 2 for s, w in weights.items()
        )


def test_tempering_downsamples_only_large_sources(spark):
    docs = make_documents_by_source(
        spark, {"huge": 400, "a": 40, "b": 39, None: 20, "tiny": 1}
    )
    docs = docs.withColumns(
        {name: F.lit("mine") for name in ("_position", "size", "target")}
    )
    expected = {"huge": 200, "a": 40, "b": 39, None: 20, "tiny": 1}
    assert dict(build_tempered_targets(docs).collect()) == expected
    mixed = mix_sources(docs, build_tempered_targets(docs), BlockSizing(size=1))
    source_order = [row.source for row in mixed.collect()]
    assert (
        mixed.columns == [*docs.columns, "mix_position"]
        and Counter(source_order) == expected
    )
    assert all(
        abs(source_order[:n].count("huge") - n * 2 / 3) < 1
        for n in range(len(source_order))
    )


def test_mixing_by_character_count_selects_more_short_documents(spark):
    rows = [
        (n, "x" * (10 if n < 50 else 2), "long" if n < 50 else "short")
        for n in range(200)
    ]
    targets = build_fixed_targets(spark, {"long": 1, "short": 1}, total=200)
    mixed = mix_sources(
        spark.createDataFrame(rows, SCHEMA), targets, BlockSizing("length(text)", 10)
    )
    assert [row.source for row in mixed.collect()] == (["long"] + ["short"] * 5) * 10


def test_schedules_many_low_weight_sources(spark):
    docs = make_documents_by_source(
        spark, {"main": 1500, **{f"site {n}": 1 for n in range(1500)}}
    )
    targets = docs.groupBy("source").agg(F.count("*").alias("target"))
    rows = schedule_sources(
        docs, targets, BlockSizing(size=1), slots_per_task=200
    ).collect()
    assert Counter((row.weight, row.in_mix) for row in rows) == {
        (1 / 2, True): 1500,
        (1 / 3000, True): 1500,
    }
    assert sorted(row.position for row in rows) == list(range(3000))


def test_low_weight_sources_follow_targets_regardless_of_size(spark, many_partitions):
    target_counts = {"main": 360, "plenty": 10, None: 30}
    docs = make_documents_by_source(spark, {"main": 360, "plenty": 900, None: 30})
    scheduled = schedule_sources(
        docs, build_fixed_targets(spark, target_counts, 400), BlockSizing(size=2)
    )
    source_order = [
        row.source for row in scheduled.where("in_mix").orderBy("position").collect()
    ]
    assert Counter(source_order) == target_counts
    for source, target in target_counts.items():
        assert all(
            abs(source_order[:n].count(source) - n * target / 400) < 2
            for n in range(400)
        )


@pytest.mark.parametrize("total", [1000, 1237])
def test_partial_block_targets_preserve_requested_weights(spark, total):
    shares = {"main": 900, **{f"site {n:03d}": 1 for n in range(100)}}
    docs = make_documents_by_source(
        spark, {source: max(2 * share, 8) for source, share in shares.items()}
    )
    scheduled = schedule_sources(
        docs, build_fixed_targets(spark, shares, total), slots_per_task=50
    )
    rows = scheduled.orderBy("position").collect()
    source_order = [row.source for row in rows if row.in_mix]
    counts = Counter()
    assert (
        total <= len(source_order) < total + 4
        and abs(source_order.count("main") - 0.9 * total) < 4
    )
    for prefix_length, source in enumerate(source_order, 1):
        counts[source] += 1
        assert all(
            abs(counts[s] - Fraction(n * prefix_length, 1000)) < 4
            for s, n in shares.items()
        )
    expected = reference_schedule(
        shares, {s: max(2 * share, 8) // 4 for s, share in shares.items()}
    )
    assert {(row.source, row.block): row.slot for row in rows} == expected


def test_large_mix_preserves_exact_weights_and_fully_includes_small_sources(spark):
    target_counts = {"vast": 300_007, "small": 401, "tiny": 7}
    total = sum(target_counts.values())
    docs = make_documents_by_source(spark, {"vast": 5, "small": 401, "tiny": 7})
    rows = schedule_sources(
        docs, build_fixed_targets(spark, target_counts, total), BlockSizing(size=1)
    ).collect()
    assert len(rows) == 413 and all(row.in_mix for row in rows)
    for row in rows:
        share = target_counts[row.source]
        assert row.weight == share / total
        assert row.block * total // share <= row.slot < (row.block + 1) * total / share


def test_exhausted_source_leaves_empty_slots_and_rows_are_deduplicated(spark):
    rows = [
        (1, "x", "a"),
        (1, "x", "a"),
        (1, "y", "b"),
        (None, None, "b"),
        (None, "z", "b"),
    ]
    targets = build_fixed_targets(spark, {"a": 1, "b": 1, "absent": 0}, 6)
    docs = spark.createDataFrame(rows, SCHEMA)
    scheduled = schedule_sources(docs, targets, BlockSizing(size=1)).collect()
    assert len(scheduled) == 4
    assert {row.slot: row.source for row in scheduled} == {
        0: "a",
        1: "b",
        3: "b",
        5: "b",
    }


def test_empty_input_returns_no_rows(spark):
    docs = make_documents_by_source(spark, {})
    assert schedule_sources(docs, build_tempered_targets(docs)).collect() == []
