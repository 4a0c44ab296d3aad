"""Live trailing totals from the stream of order lines."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.dates import week_start
from millrace.functions.numbers import TOTAL_TYPE
from millrace.operators.aggregates import summarize, totals
from millrace.operators.columns import derive
from millrace.plans.sales.orders import get_external_orders
from millrace.streaming.live_table import LiveTable, add_to_row
from millrace.streaming.runner import start

WINDOW_KEYS = ["style", "window_start", "window_end"]


def trailing_orders_table(spark: SparkSession, folder: str) -> LiveTable:
    """Return the table of order line counts and square yards per style and window.

    Each window starts on a Sunday and ends on the Saturday of its last week.
    """
    schema = f"style string, window_start date, window_end date, lines bigint, net_sy {TOTAL_TYPE}"
    return LiveTable(spark, f"{folder}/table", schema, WINDOW_KEYS, add_to_row)


def track_trailing_orders(
    order_lines: DataFrame, folder: str, weeks: int = 26, **trigger: Any
) -> StreamingQuery:
    """Maintain :func:`trailing_orders_table`, with a window starting every Sunday.

    Spark's sliding window would replicate every line into each of its windows. Pre-aggregating each
    batch by week leaves only one row per style and week to replicate.
    """
    table = trailing_orders_table(order_lines.sparkSession, folder)

    def process_batch(df: DataFrame, batch_id: int) -> None:
        weekly_df = summarize(
            df, ["style", "sunday"], lines="count(*)", net_sy="sum(net_sy)"
        )
        windows_df = derive(
            derive(weekly_df, weeks_in=f"explode(sequence(0, {weeks - 1}))"),
            window_start="sunday - 7 * weeks_in",
            window_end=f"window_start + {7 * weeks - 1}",
        )
        table.upsert(
            summarize(windows_df, WINDOW_KEYS, **totals("lines", "net_sy")), batch_id
        )

    orders_df = derive(get_external_orders(order_lines), sunday=week_start("entered"))
    return start(
        orders_df.select("style", "sunday", "net_sy"), folder, process_batch, **trigger
    )
