"""Planned products, their specs and their yarn recipes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.text import clean_text
from millrace.model import DESIGN_KEYS, GROUP_KEYS, SKU
from millrace.operators.columns import derive, explode_entries, project
from millrace.operators.joins import override_key_join, wildcard_semi_join
from millrace.operators.ranking import first_per_key


def filter_planned_products(products: DataFrame) -> DataFrame:
    """Return the products assigned to a planning group."""
    return products.where("planning_group <> ''")


def get_product_specs(products: DataFrame, machines: DataFrame) -> DataFrame:
    """Return each planned SKU's roll size, face weight and machine using its master tufting spec.

    A product with a ``spec_style`` inherits all attributes from the matching SKU in that style,
    and is dropped if none exists. The spec's face weight takes precedence over the product's.
    """
    master_specs = F.filter(
        "specs",
        lambda spec: (clean_text(spec["process"]) == "TFT")
        & (clean_text(spec["master"]) == "Y")
        & (clean_text(spec["approved"]) == "Y"),
    )
    spec_lookup = project(
        derive(products, spec=F.get(master_specs, 0)),
        *SKU,
        "style_name",
        "color_name",
        "roll_size",
        "dye_type",
        face_wt="coalesce(spec.face_wt, face_wt)",
        machine=F.when(F.col("spec").isNotNull(), clean_text("spec.machine")),
        epn=clean_text("spec.epn"),
    )
    planned_skus = project(
        filter_planned_products(products), *GROUP_KEYS, *SKU, "spec_style"
    )
    specs = override_key_join(
        planned_skus, spec_lookup, SKU, key="style", override="spec_style"
    )
    machine_lookup = project(machines, "machine", machine_description="description")
    return project(
        specs.join(machine_lookup, "machine", "left").fillna(
            "", ["machine", "machine_description"]
        ),
        *GROUP_KEYS,
        *SKU,
        "style_name",
        "color_name",
        "roll_size",
        "dye_type",
        "face_wt",
        "machine",
        "machine_description",
        "epn",
    )


def get_yarn_recipes(products: DataFrame) -> DataFrame:
    """Return the primary recipe for each planned design; a blank planned color matches all colors.

    Each design uses the recipe of its first product by ``rec_no``, regardless of backing.
    """
    records = products.select(*DESIGN_KEYS, "rec_no", "recipe")
    designs = first_per_key(records, DESIGN_KEYS, ["rec_no"], splittable=False)
    planned_designs = wildcard_semi_join(
        designs, filter_planned_products(products), ["style", "size"], "color"
    )
    entries = explode_entries(
        derive(planned_designs, recipe="array_compact(recipe)"), "recipe"
    )
    primary_entries = entries.where("entry.alternate = 0")
    return primary_entries.select(*DESIGN_KEYS, "position", "entry.*").drop("alternate")
