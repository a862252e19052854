"""Infer the batch of shipment and return lines that were recorded without one.

Each evidence type weights the candidate batches by units and selects the top one. A line uses the
first type that yields a candidate, in this order:

``batch_document``
    The order's batch document lists the SKU. For shipments, units already accounted for by the
    order's other lines are excluded.
``same_best_before``
    The SKU was received in batches with the line's best-before date.
``same_order``
    Other lines shipped the SKU to the same order.
``stock_on_hand``
    The product's batches in stock on the line's date.

Lines without a candidate are labeled ``not_batch_tracked`` if their SKU was never received with a
batch (e.g. gift items), and ``no_evidence`` otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, min_by, struct, trim, when

from stockflow.functions.quantities import total
from stockflow.functions.text import is_null_or_empty
from stockflow.operators.catalog import with_product
from stockflow.operators.cleaning import all_not_null, repeat_rows
from stockflow.operators.joins import join_on, salted_join, union_by_name
from stockflow.operators.stock import dated
from stockflow.operators.trace import get_current_batch_lines
from stockflow.storage import stage

_ORDER_ITEM_KEY = ["order_no", "sku"]


def infer_batches(
    inbound_lines: DataFrame,
    order_lines: DataFrame,
    return_lines: DataFrame,
    snapshots: DataFrame,
    order_batches: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Return one row per line without a batch, with its ``inferred_batch`` and ``evidence`` type.

    ``confidence`` is the inferred batch's share of the total candidate weight.
    """
    is_batch_missing = is_null_or_empty(trim("batch"))
    shipments = order_lines.where(col("ship_date").isNotNull()).withColumnRenamed(
        "ship_date", "move_date"
    )
    returns = return_lines.withColumnsRenamed(
        {"order_id": "order_no", "return_date": "move_date"}
    )
    lines = union_by_name(
        _with_source("shipment", shipments), _with_source("return", returns)
    ).where(is_batch_missing)
    line_counts = lines.groupBy(
        "source", *_ORDER_ITEM_KEY, "move_date", "best_before", "qty"
    ).count()
    lines = stage(with_product(line_counts, products))

    order_items = lines.select(_ORDER_ITEM_KEY)
    columns = [*_ORDER_ITEM_KEY, "batch", "qty"]
    document_lines = get_current_batch_lines(order_batches).withColumnRenamed(
        "quantity", "qty"
    )
    document_lines = join_on(document_lines, order_items, _ORDER_ITEM_KEY, "left_semi")
    batched_shipments = stage(
        salted_join(
            shipments.where(~is_batch_missing).select(columns),
            order_items,
            _ORDER_ITEM_KEY,
            "left_semi",
        )
    )
    unaccounted_units = union_by_name(
        document_lines, batched_shipments.withColumn("qty", -col("qty"))
    )
    evidence_sources = {
        "batch_document": (
            union_by_name(
                _with_source("shipment", unaccounted_units),
                _with_source("return", document_lines),
            ),
            ["source", *_ORDER_ITEM_KEY],
        ),
        "same_best_before": (inbound_lines, ["sku", "best_before"]),
        "same_order": (batched_shipments, _ORDER_ITEM_KEY),
        "stock_on_hand": (
            dated(snapshots).withColumnRenamed("snapshot_date", "move_date"),
            ["product", "move_date"],
        ),
    }
    tracked_skus = (
        inbound_lines.where(~is_batch_missing)
        .select("sku", lit(True).alias("tracked"))
        .distinct()
    )
    enriched_lines = join_on(lines, tracked_skus, ["sku"], "left")
    for evidence_type, (candidates, keys) in evidence_sources.items():
        enriched_lines = join_on(
            enriched_lines,
            _top_batch_by_units(
                evidence_type, candidates.where(~is_batch_missing), keys
            ),
            keys,
            "left",
        )

    best_match = coalesce(*evidence_sources)
    is_untracked = col("sku").isNotNull() & isnull("tracked")
    inferred_batches = enriched_lines.select(
        "source",
        "order_no",
        "move_date",
        "sku",
        "qty",
        best_match["batch"].alias("inferred_batch"),
        coalesce(
            best_match["kind"],
            when(is_untracked, "not_batch_tracked"),
            lit("no_evidence"),
        ).alias("evidence"),
        best_match["confidence"].alias("confidence"),
        "count",
    )
    return repeat_rows(stage(inferred_batches), "count")


def _with_source(source: str, df: DataFrame) -> DataFrame:
    return df.withColumn("source", lit(source))


def _top_batch_by_units(
    evidence_type: str, candidates: DataFrame, keys: list[str]
) -> DataFrame:
    """Return each key's top batch by units in a struct named after ``evidence_type``; ties go to the lowest code."""
    weight = col("weight")
    top_batch = struct(
        lit(evidence_type).alias("kind"),
        min_by("batch", struct(-weight, "batch")).alias("batch"),
        (F.max(weight) / F.sum(weight)).alias("confidence"),
    )
    return (
        candidates.where(all_not_null(keys))
        .groupBy(*keys, "batch")
        .agg(total("qty").alias("weight"))
        .where(weight > 0)
        .groupBy(*keys)
        .agg(top_batch.alias(evidence_type))
    )
