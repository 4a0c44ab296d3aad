"""Pipeline stages for the yarn planner."""

from pyspark.sql import DataFrame

from millrace.plans.yarn import balance, blends, reports, supply
from millrace.plans.yarn.parameters import YarnParameters
from millrace.sources.tables import Tables
from millrace.workspace import Stages, materialize, stage


class YarnSupply(Stages):
    """Supply stages that do not depend on the carpet planner."""

    INPUTS = ("yarns", "yarn_records")

    def __init__(self, tables: Tables, parameters: YarnParameters = YarnParameters()):
        super().__init__(tables.spark)
        self.tables = tables
        self.parameters = parameters

    @stage
    def listed(self) -> DataFrame:
        """The yarns on the planning list."""
        return blends.filter_listed_yarns(self.tables.yarns).drop(
            "costs", "process_specs"
        )

    @stage
    def stock(self) -> DataFrame:
        """Finished and work-in-progress stock by lot and warehouse."""
        return supply.stock_by_lot(
            self.tables.yarn_records("FIN", "WIP"), self.parameters
        )

    @stage
    def pending(self) -> DataFrame:
        """Purchase orders and work orders pending receipt."""
        purchases, steps = (
            self._open_records.where(f"kind = '{kind}'") for kind in ("PO", "STEP")
        )
        return supply.pending_orders(purchases, steps, self.parameters)

    @stage
    def adjustments(self) -> DataFrame:
        """Yarn still to be issued to orders or returned from them."""
        return supply.issue_adjustments(
            self._open_records.where("kind = 'ISSUE'"), self.parameters
        )

    @stage
    def lots(self) -> DataFrame:
        """Stock, pending orders and issue adjustments per lot."""
        return supply.lot_ledger(self.stock, self.pending, self.adjustments)

    def keep_supply(self) -> None:
        """Materialize the source extracts and the stages with multiple downstream consumers."""
        self.keep("listed", "stock", "_open_records", "pending", "lots")

    @stage
    def _open_records(self) -> DataFrame:
        records = self.tables.yarn_records("PO", "STEP", "ISSUE").where("status = 0")
        return records.drop(
            "cones", "quality", "location", "completed_day", "complete", "txn_type"
        )


class YarnPlanner(YarnSupply):
    """Nets yarn supply against the carpet planner's weekly ``demand``."""

    def __init__(
        self,
        tables: Tables,
        demand: DataFrame,
        parameters: YarnParameters = YarnParameters(),
    ):
        super().__init__(tables, parameters)
        self.demand = demand

    @stage
    def blend_demand(self) -> DataFrame:
        """Demand propagated from blends to their components."""
        return blends.blend_demand(self.demand, self.listed)

    @stage
    def balance(self) -> DataFrame:
        """Weekly balance per yarn, materialized because orders and reports reuse it."""
        self.keep_supply()
        weekly_balances = balance.compute_yarn_balance(
            self.listed,
            self.demand,
            self.blend_demand,
            self.lots,
            self.pending,
            self.parameters,
        )
        return materialize(weekly_balances)

    @stage
    def orders(self) -> DataFrame:
        """Recommended order quantities per yarn group and week."""
        return balance.recommend_orders(self.balance, self.parameters)

    def report(self, recipes: DataFrame) -> DataFrame:
        """Build the balance report, with the report week's orders on the subtotal rows."""
        week = self.parameters.report_week
        return reports.build_yarn_report(
            self.balance, self.demand, recipes, self.orders, week
        )
