"""Yarn process specs and clustering by machine settings."""

from operator import itemgetter

from pyspark.mllib.clustering import KMeans, KMeansModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.numbers import safe_divide
from millrace.functions.text import clean_text
from millrace.model import YARN_KEYS
from millrace.operators.aggregates import summarize
from millrace.operators.columns import derive, explode_entries, project
from millrace.operators.reshape import pivot_slots, unpivot_slots
from millrace.workspace import materialize, materialize_with_metrics

MACHINE_SETTING_COLUMNS = [
    "twist",
    "winder_speed",
    "bar_pressure",
    "belt_speed",
    "temperature",
    "dew_point",
]
SPEC_COLUMNS = [*YARN_KEYS, "file_no", *MACHINE_SETTING_COLUMNS]
BEAM_FIELDS = ["component_type", "component_color", "pct"]
MAX_BEAM = 99

# Number of candidates sampled for each initial centroid. The lowest-cost candidate is selected.
_CANDIDATES_PER_CENTROID = 8


def build_spec_matrix(yarns: DataFrame) -> DataFrame:
    """Return one row per distinct process spec, with the yarn's component and percentage per beam.

    Beam columns extend to the highest beam used by any yarn with a spec. Entries are deduplicated
    by beam, keeping the first. Unknown settings and percentages stay null.
    """
    beam_numbers = (
        f"filter(array_distinct(blend.beam), beam -> beam BETWEEN 1 AND {MAX_BEAM})"
    )

    def get_beam_component(beam: Column) -> Column:
        entry = F.element_at("blend", F.array_position("blend.beam", beam).cast("int"))
        fields = [
            clean_text(entry["yarn_type"]),
            clean_text(entry["yarn_color"]),
            entry["pct"],
        ]
        return F.struct(
            *(field.alias(name) for field, name in zip(fields, BEAM_FIELDS))
        )

    beams = F.map_from_arrays(
        F.expr(beam_numbers), F.transform(F.expr(beam_numbers), get_beam_component)
    )
    specs = (
        _explode_process_specs(yarns)
        .distinct()
        .join(project(yarns, *YARN_KEYS, beams=beams), YARN_KEYS)
    )
    specs, metrics = materialize_with_metrics(
        specs, beams="max(array_max(map_keys(beams)))"
    )
    return pivot_slots(specs, "beams", metrics["beams"] or 1)


def unpivot_spec_matrix(matrix: DataFrame) -> DataFrame:
    """Unpivot the output of :func:`build_spec_matrix` to one row per spec and beam."""
    return unpivot_slots(matrix, SPEC_COLUMNS, BEAM_FIELDS, "beam")


def cluster_yarns(yarns: DataFrame, num_clusters: int = 8, seed: int = 0) -> DataFrame:
    """Cluster yarns by their mean settings with k-means, so that they can be scheduled together.

    Settings are standardized to give each equal weight. Clusters are numbered in order of their
    lowest yarn key, and ``distance`` is the Euclidean distance to the cluster's centroid.
    """
    if num_clusters < 1:
        raise ValueError("clusters must be at least 1")
    points, num_points = _standardize_features(yarns)
    centroids = (
        _init_centroids(points, num_clusters, seed)
        if num_points
        else [[0.0] * len(MACHINE_SETTING_COLUMNS)]
    )
    if len(centroids) > 1:
        vectors = points.rdd.map(itemgetter("point"))
        initial_model = KMeansModel(centroids)
        model = KMeans.train(
            vectors, len(centroids), maxIterations=200, initialModel=initial_model
        )
        centroids = [centroid.tolist() for centroid in model.clusterCenters]
    distances = _squared_distances(centroids)
    nearest_centroid = F.array_position(distances, F.array_min(distances))
    labeled_points = materialize(derive(points, label=nearest_centroid))
    means = ", ".join(
        f"avg(point[{index}])" for index in range(len(MACHINE_SETTING_COLUMNS))
    )
    centroids = summarize(
        labeled_points,
        ["label"],
        first=F.min(F.struct(*YARN_KEYS)),
        center=f"array({means})",
    )
    sorted_centroids = centroids.selectExpr(
        "sort_array(collect_list(struct(first, label, center))) AS all"
    )
    numbered_centroids = sorted_centroids.selectExpr("posexplode(all)").selectExpr(
        "pos + 1 AS cluster", "col.*"
    )
    squared_diffs = "zip_with(point, center, (a, b) -> (a - b) * (a - b))"
    # There are at most ``num_clusters`` centroids, so broadcasting them is safe at any scale.
    return project(
        labeled_points.join(F.broadcast(numbered_centroids), "label"),
        *YARN_KEYS,
        "specs",
        "cluster",
        distance=f"sqrt(aggregate({squared_diffs}, 0D, (sum, square) -> sum + square))",
    )


def _explode_process_specs(yarns: DataFrame) -> DataFrame:
    entries = explode_entries(
        yarns.select(*YARN_KEYS, "process_specs"),
        "process_specs",
        MACHINE_SETTING_COLUMNS,
    )
    return entries.select(*YARN_KEYS, "entry.*")


def _standardize_features(yarns: DataFrame) -> tuple[DataFrame, int]:
    """Return each yarn's mean over complete specs as a ``point`` of z-scores, and the yarn count."""
    means = summarize(
        _explode_process_specs(yarns).dropna(subset=MACHINE_SETTING_COLUMNS),
        YARN_KEYS,
        specs="count(*)::int",
        **{
            name: f"(sum({name}) / count(*))::double"
            for name in MACHINE_SETTING_COLUMNS
        },
    )
    stat_exprs = {
        name: f"struct(avg({name}), stddev_pop({name}))"
        for name in MACHINE_SETTING_COLUMNS
    }
    means, metrics = materialize_with_metrics(means, count="count(*)", **stat_exprs)
    z_scores = []
    for name in MACHINE_SETTING_COLUMNS:
        mean, stddev = metrics[name]
        z_scores.append(
            safe_divide(F.col(name) - (mean or 0.0), F.lit(stddev or 0.0), on_zero=0)
        )
    return (
        project(means, *YARN_KEYS, "specs", point=F.array(*z_scores)),
        metrics["count"],
    )


def _init_centroids(
    points: DataFrame, num_clusters: int, seed: int
) -> list[list[float]]:
    """Select up to ``num_clusters`` distinct initial centroids using greedy k-means++.

    Points are sampled in proportion to their squared distance from the nearest selected centroid.
    Randomness comes from hashing the yarn keys, so the result does not depend on partitioning.
    """
    centroids, min_sq_distance = [], F.lit(None).cast("double")
    while len(centroids) < num_clusters:
        hash_args = f"{seed}, {len(centroids)}, {', '.join(YARN_KEYS)}"
        hashes = (
            f"xxhash64({trial}, {hash_args})"
            for trial in range(_CANDIDATES_PER_CENTROID)
        )
        sampling_keys = (
            f"-ln((shiftrightunsigned({hash_expr}, 12) + 0.5D) / {2**52}) / gap"
            for hash_expr in hashes
        )
        eligible_points = project(
            points, *YARN_KEYS, "point", gap=min_sq_distance if centroids else "1D"
        ).where("gap > 0")
        candidates = eligible_points.selectExpr(
            *(f"min_by(point, {key})" for key in sampling_keys)
        ).first()
        if candidates[0] is None:
            break
        costs = points.select(
            *(
                F.sum(F.least(min_sq_distance, _squared_distances([candidate])[0]))
                for candidate in candidates
            )
        )
        centroids.append(min(zip(costs.first(), candidates))[1])
        min_sq_distance = F.array_min(_squared_distances(centroids))
    return centroids


def _squared_distances(centroids: list[list[float]]) -> Column:
    terms = (
        (f"pow(point[{i}] - ({x!r}D), 2)" for i, x in enumerate(centroid))
        for centroid in centroids
    )
    return F.expr(f"array({', '.join(map(' + '.join, terms))})")
