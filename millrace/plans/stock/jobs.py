"""Jobs that publish stock reports. Each returns the report it published."""

from pyspark.sql import DataFrame

from millrace.plans.stock import drops, greige
from millrace.plans.stock.drops import DropParameters
from millrace.plans.stock.greige import GreigeParameters
from millrace.sources.publication import publishing, read_published
from millrace.sources.tables import Tables
from millrace.workspace import materialize


def publish_greige_report(
    tables: Tables, output_dir: str, parameters: GreigeParameters = GreigeParameters()
) -> DataFrame:
    """Publish the weeks of undyed stock for each style on the watch list, lowest first."""
    with publishing(tables.spark, output_dir, parameters) as writer:
        watch_list = materialize(greige.watch_list(tables.products))
        rolls = tables.stock_units("GRG")
        tufting_orders = tables.mill_orders("TFT")
        report = greige.weeks_of_stock(
            greige.styles_by_plant(tables.products, tables.machines, watch_list),
            watch_list,
            greige.stock_by_grade(rolls, tufting_orders, watch_list, parameters),
            greige.weekly_usage(
                tables.invoice_lines, tables.products, watch_list, parameters
            ),
        )
        writer.csv("report", report.orderBy("sort_no"))
    return read_published(tables.spark, output_dir, "report")


def publish_drop_report(
    tables: Tables, output_dir: str, parameters: DropParameters = DropParameters()
) -> DataFrame:
    """Publish the availability of each discontinued product and the on-hand stock by lot."""
    with publishing(tables.spark, output_dir, parameters) as writer:
        boxed_stock = tables.stock_units("CASE", "RSV")
        writer.csv(
            "on_hand_by_lot",
            drops.on_hand_by_lot(boxed_stock, tables.products, parameters),
        )
        discontinued_skus = drops.read_discontinued_skus(tables.inbox("positions"))
        production_orders = tables.mill_orders("PRD")
        report = drops.availability(
            discontinued_skus,
            tables.products,
            boxed_stock,
            tables.order_lines,
            production_orders,
            parameters,
        )
        writer.csv("report", report)
    return read_published(tables.spark, output_dir, "report")
