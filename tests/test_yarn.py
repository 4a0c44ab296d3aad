"""Tests for the yarn planner (hand-calculated cases) and yarn clustering quality."""

from datetime import date

import numpy as np
import pytest

from millrace.functions.units import PARTS_PER_POUND
from millrace.plans.yarn import jobs, specs
from millrace.sources.tables import Tables
from tests.comparison import assert_same_rows, run_reference_query


def yarn(name, **columns):
    return {"yarn_type": name, "yarn_color": "1"} | columns


def listed(name, **columns):
    return yarn(name, planning_group="P", color_group=name, **columns)


def make_wip_yarn(name, lbs):
    return yarn(name, kind="WIP", warehouse="R1", lot=name, lbs=lbs)


def test_clusters_are_compact_converged_and_independent_of_partitioning(
    spark, sample_dir
):
    yarns_df = Tables(spark, sample_dir).yarns
    rows = sorted(specs.cluster_yarns(yarns_df).collect())
    means = sorted(run_reference_query("mean_yarn_settings", sample_dir).rows)
    assert [row[:3] for row in rows] == [mean[:3] for mean in means]

    features = np.array([mean[3:] for mean in means])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = np.array([row.cluster for row in rows])
    assert list(dict.fromkeys(labels)) == list(range(1, 9))
    centroids = np.array(
        [features[labels == label].mean(axis=0) for label in range(1, 9)]
    )
    distances = np.linalg.norm(features[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), labels - 1]
    assert [row.distance for row in rows] == pytest.approx(assigned_distances)
    assert (
        np.mean(assigned_distances <= distances.min(axis=1)) >= 0.98
        and np.mean(assigned_distances**2) <= 2
    )
    assert_same_rows(specs.cluster_yarns(yarns_df.repartition(5)).collect(), rows)


@pytest.mark.parametrize("count", [1, 3])
def test_yarns_with_equal_settings_form_one_cluster(mill, count):
    spec = dict.fromkeys(specs.MACHINE_SETTING_COLUMNS, 0.1)
    tables = mill(
        yarns=[yarn(f"Y{n}", process_specs=[spec] * (n + 1)) for n in range(count)]
    )
    clusters_df = specs.cluster_yarns(tables.yarns).select("cluster", "distance")
    assert clusters_df.collect() == [(1, 0.0)] * count
