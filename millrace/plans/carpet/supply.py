"""Carpet supply: on-hand inventory and open production and tufting orders."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.dates import (
    planner_serial_to_date,
    serial_to_date,
    weeks_until_due,
)
from millrace.functions.numbers import Number, decimal_literal
from millrace.functions.text import clean_text
from millrace.model import DESIGN_KEYS, SKU
from millrace.operators.columns import derive, project
from millrace.operators.joins import semi_join
from millrace.operators.ranking import first_per_key, filter_max_per_key

MADE_DESIGN_COLUMNS = ["made_style", "made_color", "made_size"]


def available_roll_prefilter(cutoff_ft: Number) -> Column:
    """Return the part of the :func:`get_available_rolls` filter that can be pushed down to the scan."""
    length_filter = F.isnull("available_ft") | (
        F.col("available_ft") > decimal_literal(cutoff_ft)
    )
    return (F.col("quality") == 1) & length_filter


def get_available_rolls(finished_rolls: DataFrame, cutoff_ft: Number) -> DataFrame:
    """Return first-quality rolls that are available for sale and longer than the remnant cutoff."""
    sellable_rolls = finished_rolls.where(
        "status = 0 AND quality = 1 AND sales_flag = ''"
    )
    return project(
        sellable_rolls.where(F.col("available_ft") > decimal_literal(cutoff_ft)),
        *SKU,
        "roll",
        "available_ft",
        "balance_ft",
        "dye_lot",
        "warehouse",
        "location",
    )


def get_open_production(
    production_orders: DataFrame, planned_skus: DataFrame, today: date
) -> DataFrame:
    """Return the latest open order for each planned SKU and each of its alias designs.

    Aliases inherit the product's backing and are resolved one level deep, so one order can be
    credited to several products.
    """
    latest_orders = first_per_key(
        production_orders.where("complete <> 'Y'"),
        SKU,
        [F.desc("seq"), F.desc("prod_order")],
    )
    orders = latest_orders.withColumnsRenamed(
        dict(zip(DESIGN_KEYS, MADE_DESIGN_COLUMNS))
    )
    sku_designs = planned_skus.select(
        *SKU, F.inline(_own_and_alias_designs()).alias(*MADE_DESIGN_COLUMNS)
    )
    matched_orders = project(
        sku_designs.join(orders, [*MADE_DESIGN_COLUMNS, "back"]),
        *SKU,
        "prod_order",
        *MADE_DESIGN_COLUMNS,
        "qty",
        "warehouse",
        promise_date=planner_serial_to_date("promise_day"),
    )
    return derive(matched_orders, weeks_out=weeks_until_due("promise_date", today))


def get_latest_production_with_ties(
    production_orders: DataFrame, planned_skus: DataFrame
) -> DataFrame:
    """Return open orders at their SKU's highest sequence number, matching the spreadsheet version.

    All ties are kept. A completed order with a higher sequence number excludes the SKU's open orders.
    """
    latest_orders = filter_max_per_key(production_orders, SKU, "seq").where(
        "complete <> 'Y'"
    )
    return project(
        semi_join(latest_orders, planned_skus, SKU),
        "prod_order",
        *SKU,
        "seq",
        "qty",
        promise_date=serial_to_date("promise_day"),
    )


def get_open_tufting_orders(
    tufting_orders: DataFrame, planned_skus: DataFrame
) -> DataFrame:
    """Return open tufting orders for planned styles and sizes; color and backing are applied later."""
    orders = semi_join(
        tufting_orders.where("status = 0"), planned_skus, ["style", "size"]
    )
    return project(
        orders,
        "prod_order",
        *SKU,
        "qty",
        "completed_qty",
        promise_date=serial_to_date("promise_day"),
    )


def _own_and_alias_designs() -> Column:
    """Return a deduplicated array of a product's own design and its fully populated aliases."""
    aliases = F.transform(
        "aliases",
        lambda alias: F.struct(
            *(clean_text(alias[key]).alias(key) for key in DESIGN_KEYS)
        ),
    )
    valid_aliases = F.filter(
        aliases, lambda alias: F.least(*(alias[key] for key in DESIGN_KEYS)) != ""
    )
    own_design = F.array(F.struct(*DESIGN_KEYS))
    return F.coalesce(F.array_union(own_design, valid_aliases), own_design)
