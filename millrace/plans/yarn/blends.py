"""Blended yarns: compositions, component demand and bill-of-materials explosion."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.units import parts_to_pounds, percent_of_parts
from millrace.model import YARN_KEYS
from millrace.operators.aggregates import add_group_aggregates, summarize
from millrace.operators.columns import derive, explode_entries, project
from millrace.operators.graph import sum_paths_to_leaves
from millrace.operators.joins import semi_join
from millrace.operators.ranking import top_k
from millrace.workspace import materialize

COMPONENT_KEYS = ["component_type", "component_color"]


def filter_listed_yarns(yarns: DataFrame) -> DataFrame:
    """Return the yarns on the planning list."""
    return yarns.where("planning_group <> ''")


def get_blend_components(yarns: DataFrame) -> DataFrame:
    """Return one row per blend and distinct component, with the component's total ``pct``."""
    entries = project(
        explode_entries(yarns.select(*YARN_KEYS, "blend"), "blend"),
        *YARN_KEYS,
        component_type="entry.yarn_type",
        component_color="entry.yarn_color",
        pct="entry.pct",
    )
    return summarize(entries, [*YARN_KEYS, *COMPONENT_KEYS], pct="sum(pct)")


def blend_demand(demand: DataFrame, listed_yarns: DataFrame) -> DataFrame:
    """Propagate weekly demand from listed blends to their listed components.

    Demand is propagated one level only, and the blend's own demand is not reduced.
    """
    components = listed_yarns.select(YARN_KEYS).toDF(*COMPONENT_KEYS)
    edges = semi_join(get_blend_components(listed_yarns), components, COMPONENT_KEYS)
    component_demand = summarize(
        demand.join(edges, YARN_KEYS),
        [*COMPONENT_KEYS, "week"],
        parts=F.sum(percent_of_parts("parts", "pct")),
    )
    return derive(
        component_demand.toDF(*YARN_KEYS, "week", "parts"), lbs=parts_to_pounds("parts")
    )


def get_top_components(component_demand: DataFrame, count: int = 10) -> DataFrame:
    """Return the yarns with the highest total :func:`blend_demand` over the horizon."""
    top_components = top_k(
        summarize(component_demand, YARN_KEYS, parts="sum(parts)"),
        "parts",
        YARN_KEYS,
        count,
    )
    return project(
        top_components, "rank", *YARN_KEYS, total_lbs=parts_to_pounds("parts")
    )


def find_equivalent_blends(yarns: DataFrame) -> DataFrame:
    """Find blends with identical compositions, labeling each with its group's lowest yarn key.

    Grouping by composition avoids pairwise comparisons.
    """
    composition = F.sort_array(F.collect_list(F.struct(*COMPONENT_KEYS, "pct")))
    blends = materialize(
        summarize(get_blend_components(yarns), YARN_KEYS, composition=composition)
    )
    families = add_group_aggregates(
        blends,
        ["composition"],
        lead=F.min(F.struct(*YARN_KEYS)),
        family_size="count(*)",
    )
    return project(
        families.where("family_size > 1"),
        *YARN_KEYS,
        lead_type="lead.yarn_type",
        lead_color="lead.yarn_color",
        family_size="family_size",
        components="size(composition)",
    )


def explode_blends(yarns: DataFrame) -> DataFrame:
    """Recursively expand each blend into pounds of each base yarn per pound of blend.

    Paths that contain a cycle are dropped.
    """
    edges = project(
        get_blend_components(yarns),
        source="named_struct('type', yarn_type, 'color', yarn_color)",
        target="named_struct('type', component_type, 'color', component_color)",
        weight="pct::double / 100",
    )
    return project(
        sum_paths_to_leaves(edges),
        yarn_type="source.type",
        yarn_color="source.color",
        base_type="target.type",
        base_color="target.color",
        share="weight",
        paths="paths",
        min_depth="min_depth",
        max_depth="max_depth",
    )
