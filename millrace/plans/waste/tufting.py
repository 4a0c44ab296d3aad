"""Compare tufting waste with each machine's standards."""

from pyspark.sql import DataFrame

from millrace.functions.numbers import TOTAL_TYPE
from millrace.operators.aggregates import summarize, total
from millrace.operators.columns import derive, explode_entries, project, row_total
from millrace.operators.reshape import pivot_categories

# The five tufting waste categories, mapped to their labels on waste tickets.
CATEGORIES = {
    "knots": "RUN KNOTS THROUGH",
    "setup": "TUFTING SET UP",
    "weight": "WEIGHT CHECK",
    "header": "DYE HEADER CHECK",
    "beam": "BEAM YARN WASTE",
}


def compute_waste_by_order(tufting_orders: DataFrame, machines: DataFrame) -> DataFrame:
    """Compute standard (``std_``) and actual (``act_``) pounds by category per order with tickets.

    Actuals are null for categories without tickets, and unknown standards are null.
    """
    order_columns = ["prod_order", "machine", "style", "qty"]
    tickets = explode_entries(tufting_orders.select(*order_columns, "waste"), "waste")
    pivot_columns = {f"act_{category}": label for category, label in CATEGORIES.items()}
    actual_waste = pivot_categories(
        tickets, order_columns, "entry.category", "entry.lbs", pivot_columns
    )
    waste_columns = {}
    for category in CATEGORIES:
        waste_columns |= {
            f"std_{category}": f"std_{category}",
            f"act_{category}": f"act_{category}::{TOTAL_TYPE}",
        }
    with_standards = actual_waste.join(machines, "machine", "left").fillna({"np": ""})
    return project(
        with_standards,
        "prod_order",
        "machine",
        "np",
        "style",
        feet="qty",
        **waste_columns,
    )


def compute_variance_by_machine(waste_by_order: DataFrame) -> DataFrame:
    """Compute standard minus actual waste per machine, so excess waste is negative.

    Each standard is counted once per order, even if the order had no waste in that category.
    """
    sum_columns = [
        "feet",
        *(
            f"{prefix}_{category}"
            for category in CATEGORIES
            for prefix in ("std", "act")
        ),
    ]
    machine_totals = summarize(
        waste_by_order,
        ["machine", "np"],
        orders="count(*)",
        **{n: f"{total(n)}::{TOTAL_TYPE}" for n in sum_columns},
    )
    suffixes = [*CATEGORIES, "total"]
    variances = derive(
        machine_totals,
        std_total=row_total(f"std_{category}" for category in CATEGORIES),
        act_total=row_total(f"act_{category}" for category in CATEGORIES),
        **{f"var_{suffix}": f"std_{suffix} - act_{suffix}" for suffix in suffixes},
    )
    waste_columns = (
        f"{prefix}_{suffix}" for suffix in suffixes for prefix in ("std", "act", "var")
    )
    return variances.select("machine", "np", "orders", "feet", *waste_columns)
