"""Shared domain constants: key columns and the planning horizon."""

from datetime import date

# A design is a carpet before backing is applied; a SKU is the item that is stocked and sold.
DESIGN_KEYS = ["style", "color", "size"]
SKU = [*DESIGN_KEYS, "back"]
YARN_KEYS = ["yarn_type", "yarn_color"]

# Identifies SKUs or yarns that are made together in one production run.
GROUP_KEYS = ["planning_group", "color_group"]

ORDER_LINE_KEYS = ["order_no", "order_line"]

# Length of the planning horizon in weeks.
HORIZON_WEEKS = 20

# Default as-of date when the caller provides none. Jobs never read the system clock.
DEFAULT_TODAY = date(2026, 1, 23)
