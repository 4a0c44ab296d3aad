"""The carpet planning pipeline: its stages and their dependencies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.dates import weeks_until_due
from millrace.model import DESIGN_KEYS, GROUP_KEYS, ORDER_LINE_KEYS, SKU
from millrace.operators.columns import derive
from millrace.operators.ranking import first_per_key
from millrace.operators.scopes import KeyFilter
from millrace.plans.carpet import (
    availability,
    catalog,
    demand,
    forecast,
    materials,
    position,
    replenishment,
    reports,
    schedule,
    supply,
)
from millrace.plans.carpet.parameters import CarpetParameters
from millrace.sources.pushdown import (
    PushdownFilter,
    build_codes_predicate,
    build_semi_join_predicate,
    is_zero_or_null,
)
from millrace.sources.tables import Tables
from millrace.workspace import Stages, stage

_PRODUCT_COLUMNS = [
    "rec_no",
    *SKU,
    *GROUP_KEYS,
    "style_name",
    "color_name",
    "dye_type",
    "roll_size",
    "face_wt",
    "spec_style",
    "specs",
    "aliases",
    "recipe",
]
_RESERVED_ROLL_COLUMNS = ["roll", *SKU, *ORDER_LINE_KEYS, "status", "balance_ft"]


class CarpetPlanner(Stages):
    """The pipeline stages of a single carpet planner run."""

    INPUTS = (
        "products",
        "machines",
        "forecasts",
        "stock_units",
        "order_lines",
        "mill_orders",
    )

    # Required columns for each database table. The forecast comes from a manually maintained sheet.
    DATABASE_INPUTS = {
        "products": _PRODUCT_COLUMNS,
        "machines": ["rec_no", "machine", "description"],
        "stock_units": [
            *_RESERVED_ROLL_COLUMNS,
            "kind",
            "quality",
            "sales_flag",
            "available_ft",
            "dye_lot",
            "warehouse",
            "location",
        ],
        "order_lines": [
            *ORDER_LINE_KEYS,
            *SKU,
            "qty",
            "uom",
            "promise_day",
            *demand.PROGRESS_COLUMNS,
            "assignments",
        ],
        "mill_orders": [
            "prod_order",
            "kind",
            *SKU,
            "qty",
            "promise_day",
            "warehouse",
            "seq",
            "complete",
        ],
    }

    # To avoid skew, only bucket tables with few rows per key. Rolls and order lines for a hot SKU are
    # aggregated map-side, or joined to the planning list so that Spark can split skewed partitions.
    BUCKETS = {"products": SKU, "sku_forecast": SKU, "recipes": DESIGN_KEYS}

    # Stages read more than once when computing the yarn demand and the extracts, respectively.
    FOR_YARN = ("products", "production", "recipes", "position")
    FOR_EXTRACTS = (
        *FOR_YARN,
        "specs",
        "sku_forecast",
        "outgoing_demand",
        "_planned_skus",
        "_free_rolls",
        "_live_lines",
        "_held_rolls",
        "_assignments",
    )

    def __init__(
        self, tables: Tables, parameters: CarpetParameters = CarpetParameters()
    ):
        super().__init__(tables.spark)
        self.tables = tables.filtered(_build_pushdown_filters(parameters))
        self.parameters = parameters
        self.will_reuse("position", "yarn_demand")

    @stage
    def products(self) -> DataFrame:
        """Product master columns needed for planning, deduplicated by SKU."""
        records = self.tables.clean("products").select(_PRODUCT_COLUMNS)
        return first_per_key(records, SKU, ["rec_no"], splittable=False)

    @stage
    def planned(self) -> DataFrame:
        """Products on the planning list."""
        return catalog.filter_planned_products(self.products)

    @stage
    def specs(self) -> DataFrame:
        """Manufacturing specs for each planned SKU."""
        return catalog.get_product_specs(self.products, self.tables.machines)

    @stage
    def recipes(self) -> DataFrame:
        """Yarn recipe for each planned design."""
        return catalog.get_yarn_recipes(self.products)

    @stage
    def sku_forecast(self) -> DataFrame:
        """The forecast sheet aggregated by SKU."""
        return forecast.aggregate_forecast_by_sku(self.tables.raw("forecasts"))

    @stage
    def matched_forecast(self) -> DataFrame:
        """The SKU forecast with group keys, which are null for unplanned SKUs."""
        return forecast.match_forecast(self.sku_forecast, self.planned)

    @stage
    def available_rolls(self) -> DataFrame:
        """Rolls of planned SKUs that are available for sale."""
        return self._if_planned(self._free_rolls)

    @stage
    def production(self) -> DataFrame:
        """Open production orders, mapped to planned SKUs."""
        orders = self.tables.mill_orders("PRD")
        return supply.get_open_production(orders, self.planned, self.parameters.today)

    @stage
    def assignments(self) -> DataFrame:
        """Production of planned SKUs that is assigned to customer orders."""
        return self._if_planned(self._assignments)

    @stage
    def reservations(self) -> DataFrame:
        """Rolls of planned SKUs that are reserved for customer orders."""
        return self._if_planned(self._reservations)

    @stage
    def outgoing_demand(self) -> DataFrame:
        """All customer demand for planned SKUs."""
        all_demand = demand.outgoing_demand(
            self._assignments,
            self._reservations,
            self._backorders,
            self.parameters.today,
        )
        return self._if_planned(all_demand)

    @stage
    def flows(self) -> DataFrame:
        """Receipts and shipments by due week."""
        return demand.weekly_flows(self.production, self.outgoing_demand)

    @stage
    def position(self) -> DataFrame:
        """Net inventory position per planned SKU. Always materialized, as downstream stages reuse it."""
        return position.compute_inventory_position(
            self.specs,
            self.sku_forecast.drop("forecast_rows"),
            self._free_rolls,
            self.production,
            self._assignments,
            self._backorders,
        )

    @stage
    def run_sizes(self) -> DataFrame:
        """Weeks of cover and run size per color group."""
        sizes = self.parameters.run_sizes
        target = self.parameters.cover.target
        return replenishment.compute_group_run_sizes(self.position, sizes, target)

    @stage
    def recommendations(self) -> DataFrame:
        """Inventory position with the number of rolls to produce now."""
        return replenishment.recommend_rolls(self.position, self.parameters.cover)

    @stage
    def report(self) -> DataFrame:
        """Recommendations and their totals, with the most urgent color group ranked first."""
        return reports.build_cycle_report(self.recommendations, self.run_sizes)

    @stage
    def schedule(self) -> DataFrame:
        """Recommendations with the rolls to produce over the full horizon."""
        return schedule.schedule_runs(self.recommendations, self.parameters.cover)

    @stage
    def planned_orders(self) -> DataFrame:
        """The schedule converted to planned orders by week."""
        return schedule.planned_orders(self.schedule)

    @stage
    def availability(self) -> DataFrame:
        """The week in which each backordered line can be fulfilled."""
        backorders = derive(
            self._backorders,
            weeks_out=weeks_until_due("promise_date", self.parameters.today),
        )
        return availability.compute_backorder_availability(
            backorders, self.position, self.production, self.planned_orders
        )

    @stage
    def yarn_demand(self) -> DataFrame:
        """Weekly yarn demand for open and planned orders. Always materialized."""
        return self.yarn_demand_for(self.planned_orders)

    @stage
    def tufting_demand(self) -> DataFrame:
        """Yarn demand per open or planned order."""
        return materials.tufting_demand(
            self.planned_orders,
            self.production,
            self.position,
            self.recipes,
            self.parameters.today,
        )

    def yarn_demand_for(self, planned_orders: DataFrame) -> DataFrame:
        """Compute weekly yarn demand for open orders and the given planned orders."""
        return materials.yarn_demand(
            planned_orders,
            self.production,
            self.position,
            self.recipes,
            self.parameters.today,
            self.parameters.yarn_waste_pct,
        )

    def _if_planned(self, df: DataFrame) -> DataFrame:
        return df.join(self._planned_skus, SKU, "left_semi")

    def _thinned(self, stage_name: str, df: DataFrame) -> DataFrame:
        """Prefilter to planned SKUs if the stage will be materialized. A few unplanned SKUs may remain."""
        return df.where(self._scope.passes) if self.is_reused(stage_name) else df

    @stage
    def _planned_skus(self) -> DataFrame:
        return self.planned.select(SKU)

    @stage
    def _scope(self) -> KeyFilter:
        return KeyFilter.of(
            catalog.filter_planned_products(self.tables.clean("products")), SKU
        )

    # The stages below may contain unplanned SKUs. The position stage aggregates them to one row per
    # SKU before joining to the planning list, which is much cheaper than joining first.

    @stage
    def _live_lines(self) -> DataFrame:
        return self._thinned(
            "_live_lines", demand.select_active_order_lines(self.tables.order_lines)
        )

    @stage
    def _free_rolls(self) -> DataFrame:
        cutoff = self.parameters.roll_cutoff_ft
        candidate_rolls = self.tables.stock_units(
            "FIN", stored_as=supply.available_roll_prefilter(cutoff)
        )
        return self._thinned(
            "_free_rolls", supply.get_available_rolls(candidate_rolls, cutoff)
        )

    @stage
    def _held_rolls(self) -> DataFrame:
        finished_rolls = self.tables.stock_units("FIN").select(_RESERVED_ROLL_COLUMNS)
        if self.is_reused("_held_rolls"):
            return demand.filter_reservation_candidates(
                finished_rolls, self._live_lines
            )
        return finished_rolls

    @stage
    def _assignments(self) -> DataFrame:
        return demand.get_production_assignments(self._live_lines, self._held_rolls)

    @stage
    def _reservations(self) -> DataFrame:
        rolls = self._thinned("outgoing_demand", self._held_rolls)
        return demand.get_roll_reservations(rolls, self.tables.order_lines)

    @stage
    def _backorders(self) -> DataFrame:
        return demand.get_backorders(self._live_lines)


def _build_pushdown_filters(parameters: CarpetParameters) -> dict[str, PushdownFilter]:
    """Build pushdown predicates that filter out most rolls and mill orders in the source database."""

    def build_roll_predicate(tables: Tables) -> Column:
        is_planned = build_semi_join_predicate(
            "style", catalog.filter_planned_products(tables.products)
        )
        is_available = (
            is_zero_or_null("status")
            & supply.available_roll_prefilter(parameters.roll_cutoff_ft)
            & is_planned
        )
        # Unreserved rolls have order number 0, so they match any order line with that number.
        no_zero_order = tables.order_lines.where("order_no = 0").isEmpty()
        return build_codes_predicate("kind", "FIN") & (
            is_available | (F.col("order_no") != 0) | F.lit(not no_zero_order)
        )

    return {
        "stock_units": PushdownFilter(build_roll_predicate, ["style"]),
        "mill_orders": PushdownFilter(lambda _: build_codes_predicate("kind", "PRD")),
    }
