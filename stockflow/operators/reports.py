"""Sales, inbound and returns reports: aggregate lines into groups and route the groups to tabs.

A route assigns a group to its tab when the report matches and the SKU or description equals its match_value.
Routes are evaluated independently, so a group can appear in several tabs or none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    countDistinct,
    create_map,
    explode,
    lit,
    when,
)

from stockflow.functions.quantities import coalesce_zero, total
from stockflow.functions.text import RESTOCK_MARKER, fold, is_restocked, coalesce_empty
from stockflow.operators.catalog import with_product_name
from stockflow.operators.cleaning import all_not_null, fill_null_strings
from stockflow.operators.joins import union_by_name
from stockflow.operators.ordered import OrderedGroups

SALES_GROUP_KEY = ["sku", "description", "batch"]
INBOUND_GROUP_KEY = ["sku", "batch"]
RETURNS_GROUP_KEY = ["sku", "description", "batch", "sellable"]

_MATCH_COLUMNS = ("sku", "description")
_ROUTE_JOIN_KEY = ["report", "match_on", "match_value"]


def aggregate_sales(order_lines: DataFrame, keep_null_keys: bool = False) -> DataFrame:
    """Sum units per SKU, description and batch, regardless of status.

    Lines with a null grouping key, such as sales without a batch, are dropped by default.
    """
    lines = (
        order_lines
        if keep_null_keys
        else order_lines.where(all_not_null(SALES_GROUP_KEY))
    )
    return _sum_quantity(lines, SALES_GROUP_KEY)


def aggregate_inbound(inbound_lines: DataFrame) -> DataFrame:
    """Sum units per SKU and batch, treating a null SKU or batch as ``''``."""
    return _sum_quantity(
        fill_null_strings(inbound_lines, INBOUND_GROUP_KEY), INBOUND_GROUP_KEY
    )


def build_inbound_groups(inbound_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return :func:`aggregate_inbound` with the catalog product name as ``description``."""
    return with_product_name(aggregate_inbound(inbound_lines), products, "description")


def restocked(return_lines: DataFrame, marker: str = RESTOCK_MARKER) -> DataFrame:
    return return_lines.where(is_restocked(marker))


def aggregate_returns(
    return_lines: DataFrame, keep_null_keys: bool = False
) -> DataFrame:
    """Sum units per SKU, description, batch and disposition.

    A null description or batch is treated as ``''``. Lines with a null SKU or disposition are
    dropped by default.
    """
    lines = (
        return_lines
        if keep_null_keys
        else return_lines.where(all_not_null(["sku", "sellable"]))
    )
    return _sum_quantity(
        fill_null_strings(lines, ["description", "batch"]), RETURNS_GROUP_KEY
    )


def build_returns_groups(
    return_lines: DataFrame, marker: str = RESTOCK_MARKER, keep_null_keys: bool = False
) -> DataFrame:
    """Apply :func:`aggregate_returns` to restocked returns only."""
    return aggregate_returns(restocked(return_lines, marker), keep_null_keys)


def build_all_report_groups(
    inbound_lines: DataFrame,
    order_lines: DataFrame,
    return_lines: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Union the groups of all three reports, labeled by a ``report`` column."""
    return union_by_name(
        with_report_name("sales", aggregate_sales(order_lines)),
        with_report_name("inbound", build_inbound_groups(inbound_lines, products)),
        with_report_name("returns", build_returns_groups(return_lines)),
    )


def with_report_name(report: str, df: DataFrame) -> DataFrame:
    return df.select(lit(report).alias("report"), "*")


def route_to_tabs(groups: DataFrame, routes: DataFrame) -> DataFrame:
    """Return one row per group and matching tab. ``groups`` must have a ``report`` column.

    Each group is exploded into one row keyed by SKU and one by description, so a single equi-join suffices.
    """
    match_map = create_map(
        *(expr for name in _MATCH_COLUMNS for expr in (lit(name), col(name)))
    )
    candidates = groups.select("*", explode(match_map).alias("match_on", "match_value"))
    columns = [name for name in groups.columns if name != "report"]
    return candidates.join(
        routes.select(*_ROUTE_JOIN_KEY, "tab"), _ROUTE_JOIN_KEY
    ).select("report", "tab", *columns)


def add_row_numbers(routed_groups: DataFrame, order_by: list[str]) -> DataFrame:
    """Add ``row_no``, the row number within each tab."""
    numbered = (
        OrderedGroups.of(routed_groups, ["report", "tab"], order_by)
        .row_number("row_no")
        .to_frame()
    )
    return numbered.select("report", "tab", col("row_no").cast("int"), *order_by, "qty")


def build_tab_manifest(groups: DataFrame, routes: DataFrame) -> DataFrame:
    """Return the row count, distinct batch count and total units of every tab, with zeros for empty tabs."""
    tab_stats = (
        route_to_tabs(groups, routes)
        .groupBy("report", "tab")
        .agg(
            count("*").alias("row_count"),
            countDistinct("batch").alias("batches"),
            F.sum("qty").alias("qty"),
        )
    )
    metrics = (
        coalesce_zero(name).alias(name) for name in ("row_count", "batches", "qty")
    )
    return routes.join(tab_stats, ["report", "tab"], "left").select(
        "report", "tab", "tab_order", *metrics
    )


def compute_report_leakage(
    inbound_lines: DataFrame,
    order_lines: DataFrame,
    return_lines: DataFrame,
    products: DataFrame,
    routes: DataFrame,
) -> DataFrame:
    """Count lines and units per report, SKU and ``fate``: the drop reason, or how many tabs matched."""

    def aggregate_by_drop_reason(
        lines: DataFrame, drop_reason: Column, *keys: str
    ) -> DataFrame:
        return _aggregate_line_totals(
            lines.withColumn("dropped", drop_reason), [*keys, "dropped"]
        )

    sales_drop_reason = when(~all_not_null(SALES_GROUP_KEY), "null_key")
    returns_drop_reason = when(~all_not_null(["sku", "sellable"]), "null_key").when(
        ~is_restocked(), "not_restocked"
    )
    line_totals = union_by_name(
        with_report_name(
            "sales",
            aggregate_by_drop_reason(
                order_lines, sales_drop_reason, "sku", "description"
            ),
        ),
        with_report_name(
            "returns",
            aggregate_by_drop_reason(
                return_lines, returns_drop_reason, "sku", "description"
            ),
        ),
        with_report_name(
            "inbound",
            with_product_name(
                _aggregate_line_totals(inbound_lines, ["sku"]), products, "description"
            ),
        ),
    )
    for name in _MATCH_COLUMNS:
        tab_counts = (
            routes.where(col("match_on") == name)
            .groupBy("report", "match_value")
            .agg(count("*").alias(f"{name}_tabs"))
        )
        line_totals = line_totals.withColumn("match_value", coalesce_empty(name)).join(
            tab_counts, ["report", "match_value"], "left"
        )
    num_tabs = coalesce_zero("sku_tabs") + coalesce_zero("description_tabs")
    routing_status = (
        when(num_tabs == 0, "no_tab")
        .when(num_tabs == 1, "one_tab")
        .otherwise("several_tabs")
    )
    return line_totals.groupBy(
        "report", "sku", coalesce("dropped", routing_status).alias("fate")
    ).agg(total("line_count").alias("line_count"), total("qty").alias("qty"))


def find_route_near_misses(
    order_lines: DataFrame, return_lines: DataFrame, routes: DataFrame
) -> DataFrame:
    """Find descriptions that differ from a route's match value only in case or leading and trailing spaces."""
    description_totals = _aggregate_line_totals(
        union_by_name(
            with_report_name("sales", order_lines),
            with_report_name("returns", return_lines),
        ),
        ["report", "description"],
    )
    description_routes = routes.where(col("match_on") == "description").withColumn(
        "folded", fold("match_value")
    )
    return (
        description_totals.withColumn("folded", fold("description"))
        .join(description_routes, ["report", "folded"])
        .where(col("description") != col("match_value"))
        .select("report", "tab", "description", "match_value", "line_count", "qty")
    )


def _sum_quantity(lines: DataFrame, keys: list[str]) -> DataFrame:
    return lines.groupBy(*keys).agg(total("qty").alias("qty"))


def _aggregate_line_totals(lines: DataFrame, keys: list[str]) -> DataFrame:
    return lines.groupBy(*keys).agg(
        count("*").alias("line_count"), total("qty").alias("qty")
    )
