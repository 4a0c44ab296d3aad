"""Projected yarn balances, order recommendations and shortages over the planning horizon.

Weight columns ending in ``parts`` are exact, so rounding never turns a zero balance into a shortage.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.numbers import decimal_literal
from millrace.functions.series import scan_left
from millrace.functions.units import PARTS_TYPE, parts_to_pounds, pounds_to_parts
from millrace.model import DESIGN_KEYS, GROUP_KEYS, HORIZON_WEEKS, SKU, YARN_KEYS
from millrace.operators.aggregates import per_key, summarize, totals
from millrace.operators.columns import derive, project, union_by_name
from millrace.operators.reshape import explode_weeks, running_balance
from millrace.plans.yarn.parameters import YarnParameters

UNLISTED = "Unlisted"


def compute_yarn_balance(
    listed_yarns: DataFrame,
    demand: DataFrame,
    blend_demand: DataFrame,
    lots: DataFrame,
    pending_orders: DataFrame,
    parameters: YarnParameters,
) -> DataFrame:
    """Compute the weekly closing ``balance`` of each yarn that is listed or has demand.

    The opening balance is finished lots of usable size plus all work in progress. Pending orders
    count as arrivals if their lot is usable or has a positive pending quantity. Issue adjustments
    are excluded because the demand already includes their orders.
    """
    is_usable = F.col("fin_lbs") >= decimal_literal(parameters.min_lot_lbs)
    yarns = summarize(
        union_by_name(
            project(listed_yarns, *YARN_KEYS, *GROUP_KEYS, "supplier", planned="true"),
            project(demand, *YARN_KEYS, planned="true"),
            project(
                lots, *YARN_KEYS, "wip_lbs", fin_lbs=F.when(is_usable, F.col("fin_lbs"))
            ),
        ),
        YARN_KEYS,
        **{name: F.max(name) for name in ["planned", *GROUP_KEYS, "supplier"]},
        **totals("fin_lbs", "wip_lbs"),
    )
    yarns = yarns.where("planned").fillna(UNLISTED, GROUP_KEYS).fillna({"supplier": ""})
    arrivals = pending_orders.join(
        lots.where(is_usable | (F.col("pending") > 0)), "lot", "left_semi"
    )
    movements = summarize(
        union_by_name(
            project(
                union_by_name(demand, blend_demand),
                *YARN_KEYS,
                "week",
                demand_parts="parts",
            ),
            project(arrivals, *YARN_KEYS, "week", arrivals="balance"),
        ),
        [*YARN_KEYS, "week"],
        **totals("arrivals", "demand_parts"),
    )
    yarn_weeks = explode_weeks(yarns.drop("planned")).join(
        movements, [*YARN_KEYS, "week"], "left"
    )
    weekly_balances = derive(
        yarn_weeks.fillna(0, ["arrivals", "demand_parts"]),
        balance_parts=running_balance(
            YARN_KEYS,
            opening=pounds_to_parts("fin_lbs + wip_lbs"),
            change=pounds_to_parts("arrivals") - F.col("demand_parts"),
        ),
    )
    return derive(
        weekly_balances,
        demand=parts_to_pounds("demand_parts"),
        balance=parts_to_pounds("balance_parts"),
    )


def recommend_orders(balance: DataFrame, parameters: YarnParameters) -> DataFrame:
    """Recommend weekly order quantities per yarn group, as negative numbers (0 for no order).

    An order is recommended when the balance would stay negative through the end of the horizon.
    It is sized to bring the balance to exactly zero in the last week it has to cover.
    """
    first_week = parameters.first_order_week
    last_week = parameters.last_order_week
    weekly_balances = summarize(
        balance, [*GROUP_KEYS, "week"], parts="sum(balance_parts)"
    )
    balance_series = "sort_array(collect_list(struct(week, parts))).parts"
    groups = summarize(weekly_balances, GROUP_KEYS, balances=balance_series)

    def accumulate_orders(total_ordered: Column, week: Column) -> Column:
        stays_negative = (
            F.array_max(F.slice("balances", week, HORIZON_WEEKS)) + total_ordered < 0
        )
        shortfall = -F.element_at("balances", week + (parameters.order_span - 1))
        return F.when(stays_negative, shortfall).otherwise(total_ordered)

    order_weeks = f"sequence({first_week}, {last_week})"
    groups = derive(
        groups,
        ordered=scan_left(order_weeks, F.lit(0).cast(PARTS_TYPE), accumulate_orders),
    )
    group_weeks = groups.selectExpr(
        *GROUP_KEYS, "ordered", f"posexplode({order_weeks}) AS (step, week)"
    )
    orders = project(
        group_weeks,
        *GROUP_KEYS,
        "week",
        recommended_parts="ordered[step] - ordered[step + 1]",
    )
    return derive(orders, recommended=parts_to_pounds("recommended_parts"))


def find_orders_with_shortages(
    planned_orders: DataFrame, recipes: DataFrame, balance: DataFrame
) -> DataFrame:
    """Find planned carpet orders that need a yarn with a negative balance in the order's week.

    Each row includes the yarn with the largest shortage and that yarn's first shortage week.
    """
    shortages = project(
        balance.where("balance_parts < 0"),
        *YARN_KEYS,
        "week",
        "balance_parts",
        short_since=f"min(week) OVER (PARTITION BY {', '.join(YARN_KEYS)})",
    )
    design_yarns = (
        recipes.where("oz_per_sy > 0").select(*DESIGN_KEYS, *YARN_KEYS).distinct()
    )
    requirements = per_key(planned_orders, [*DESIGN_KEYS, "week"]).join(
        design_yarns, DESIGN_KEYS
    )
    shortage_struct = F.struct("balance_parts", *YARN_KEYS, "short_since")
    designs = per_key(
        requirements.join(shortages, [*YARN_KEYS, "week"], "left"),
        [*DESIGN_KEYS, "week"],
        yarns="count(*)",
        short_yarns="count(short_since)",
        worst=F.min(F.when(F.col("short_since").isNotNull(), shortage_struct)),
    )
    at_risk_orders = planned_orders.join(
        designs.where("short_yarns > 0"), [*DESIGN_KEYS, "week"]
    )
    at_risk_orders = at_risk_orders.select(
        *SKU, "week", "order_type", "order_lf", "yarns", "short_yarns", "worst.*"
    )
    return derive(at_risk_orders, balance=parts_to_pounds("balance_parts"))
