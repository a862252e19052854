"""Batch recalls: affected orders, their contact details and recipient counts."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    countDistinct,
    count_if,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    isnull,
    lag,
    lit,
    pmod,
    row_number,
    when,
    xxhash64,
)

from stockflow.functions.dates import month_start
from stockflow.functions.quantities import total
from stockflow.functions.text import address_key, recipient
from stockflow.operators.cleaning import all_not_null
from stockflow.operators.graph import connected_components
from stockflow.operators.joins import join_on, salted_join
from stockflow.operators.trace import (
    get_current_batch_documents,
    get_current_batch_lines,
    get_current_order_documents,
    filter_responses_by_keys,
)
from stockflow.schemas import BATCH_KEY
from stockflow.sizes import max_group_rows, compute_num_partitions
from stockflow.sources.responses import ADDRESS_COLUMNS
from stockflow.storage import stage

QUALITY_CAUSES = ("tastes off", "bottle leaking")

# 2**14 registers give a standard error below 1 percent.
_SKETCH_BITS = 14
_ORDERS_PER_TASK = 100_000
# Salt buckets are hash-partitioned, so each task needs many of them for the load to balance.
_PARTITIONS_PER_TASK = 32
# Any batch outside the 10,000 largest holds less than 0.01% of the lines.
_MAX_SPLIT_BATCHES = 10_000
_LARGE_BATCH_SAMPLE_COUNT = 40


def find_batches_with_complaints(
    return_lines: DataFrame, causes: Sequence[str] = QUALITY_CAUSES, threshold: int = 3
) -> DataFrame:
    """Return batches with at least ``threshold`` returns whose cause starts with one of ``causes``."""
    is_complaint = reduce(
        operator.or_, map(col("return_cause").startswith, causes), lit(False)
    )
    return (
        return_lines.where(all_not_null(BATCH_KEY) & is_complaint)
        .groupBy(*BATCH_KEY)
        .agg(count("*").alias("complaints"))
        .where(col("complaints") >= threshold)
    )


def build_recall_list(
    recalled_batches: DataFrame, order_batches: DataFrame, order_docs: DataFrame
) -> DataFrame:
    """Return every order that received one of the ``recalled_batches``, with its address where known."""
    extra_columns = [name for name in recalled_batches.columns if name not in BATCH_KEY]
    recalled_lines = join_on(
        get_current_batch_lines(order_batches), recalled_batches, BATCH_KEY
    )
    affected_orders = stage(
        recalled_lines.groupBy("order_no", *recalled_batches.columns).agg(
            total("quantity").alias("quantity")
        )
    )
    affected_docs = filter_responses_by_keys(
        affected_orders.selectExpr("order_no AS request_key").distinct(), order_docs
    )
    contacts = affected_orders.join(
        get_current_order_documents(affected_docs, ADDRESS_COLUMNS), "order_no", "left"
    )
    return contacts.select(
        *BATCH_KEY, "order_no", *extra_columns, "quantity", *ADDRESS_COLUMNS
    )


def compute_batch_exposure(
    order_batches: DataFrame, order_docs: DataFrame
) -> DataFrame:
    """Count the orders, units, recipients and countries reached by each batch.

    Exploded and grouped lines use far more memory than the documents' shuffle size suggests, so the
    partition count is derived from the document count. Lines are repartitioned by batch so that later
    shuffles carry only aggregates. Skewed batches are salted by order number, which keeps each order in one bucket.
    """
    num_partitions = compute_num_partitions(
        order_batches.sparkSession, order_batches.count(), _ORDERS_PER_TASK
    )
    contacts = get_current_order_documents(order_docs, ["email", "country"]).withColumn(
        "email", recipient("email")
    )
    is_large = xxhash64(*BATCH_KEY).isin(_find_skewed_batch_hashes(order_batches))
    lines = (
        get_current_batch_documents(order_batches)
        .join(contacts, "order_no", "left")
        .select("order_no", "email", "country", inline("lines"))
        .where(all_not_null(BATCH_KEY))
        .withColumn(
            "part",
            pmod(
                xxhash64("order_no"),
                when(is_large, _PARTITIONS_PER_TASK * num_partitions).otherwise(1),
            ),
        )
        .repartition(num_partitions, *BATCH_KEY, "part")
    )
    is_first = (
        row_number().over(
            Window.partitionBy(*BATCH_KEY, "email").orderBy("part", "country")
        )
        == 1
    )
    return (
        _exposure_of_parts(lines, is_large)
        .repartition(num_partitions, *BATCH_KEY, "email")
        .withColumn("is_new_recipient", is_first & isnotnull("email"))
        .groupBy(*BATCH_KEY)
        .agg(
            total("orders").alias("orders"),
            total("quantity").alias("quantity"),
            (total("recipients") + count_if("is_new_recipient")).alias("recipients"),
            total("unreachable_orders").alias("unreachable_orders"),
            countDistinct("country").alias("countries"),
        )
    )


def _exposure_of_parts(lines: DataFrame, is_large: Column) -> DataFrame:
    """Compute partial aggregates per batch, salt bucket (``part``) and country.

    No shuffle is needed if ``lines`` is already partitioned by batch and ``part``. A recipient can appear in
    several buckets of a skewed batch, so those rows keep their ``email`` to be deduplicated and counted later.
    """
    previous_order = lag("order_no").over(
        Window.partitionBy(*BATCH_KEY, "part", "email").orderBy("order_no")
    )
    is_new_order = ~col("order_no").eqNullSafe(col("earlier_order"))
    return (
        lines.withColumn("earlier_order", previous_order)
        .groupBy(
            *BATCH_KEY, "part", "country", when(is_large, col("email")).alias("email")
        )
        .agg(
            count_if(is_new_order).alias("orders"),
            F.sum("quantity").alias("quantity"),
            count_if(isnull("earlier_order") & isnotnull("email") & ~is_large).alias(
                "recipients"
            ),
            count_if(is_new_order & isnull("email")).alias("unreachable_orders"),
        )
    )


def _find_skewed_batch_hashes(order_batches: DataFrame) -> list[int]:
    """Return the hashes of batches with too many lines for one task, estimated from a sample of the responses.

    Only the sample is decoded here. Sampling affects partitioning only; the final counts include every line.
    """
    max_rows = max_group_rows(order_batches.sparkSession)
    sampling_interval = max(max_rows // _LARGE_BATCH_SAMPLE_COUNT, 1)
    sample = order_batches.where(xxhash64("response_id") % sampling_interval == 0)
    sample_counts = (
        get_current_batch_lines(sample).groupBy(xxhash64(*BATCH_KEY)).count()
    )
    skewed_batches = sample_counts.where(
        col("count") * sampling_interval > max_rows
    ).orderBy(desc("count"))
    return [batch_hash for batch_hash, _ in skewed_batches.take(_MAX_SPLIT_BATCHES)]


def estimate_recipient_reach(
    order_lines: DataFrame, order_docs: DataFrame
) -> DataFrame:
    """Estimate distinct recipients per SKU and month, and per SKU (null month), from the same HLL sketches."""
    recipients = (
        get_current_order_documents(order_docs, ["email"])
        .where(recipient("email").isNotNull())
        .select("order_no", xxhash64(recipient("email")).alias("recipient"))
    )
    shipped_lines = order_lines.where(
        all_not_null(["order_no", "sku", "ship_date"])
    ).select("order_no", "sku", month_start("ship_date").alias("month"))
    monthly_sketches = (
        salted_join(shipped_lines, recipients, ["order_no"])
        .groupBy("sku", "month")
        .agg(
            count("*").alias("line_count"),
            hll_sketch_agg("recipient", _SKETCH_BITS).alias("sketch"),
        )
    )
    return monthly_sketches.groupingSets(
        [["sku", "month"], ["sku"]], "sku", "month"
    ).agg(
        F.sum("line_count").alias("line_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("recipients"),
    )


def recipient_groups(order_docs: DataFrame) -> DataFrame:
    """Assign each order to a group of orders transitively connected by shared emails or addresses.

    Orders are never compared pairwise. Each email gets one canonical address (``home``) with edges to its
    other addresses, so the graph only contains recipients who used more than one address.
    """
    address_columns = [
        "country",
        "postal_code",
        "house_number",
        "house_number_addition",
    ]
    orders = stage(
        get_current_order_documents(order_docs, ["email", *address_columns]).select(
            "order_no",
            recipient("email").alias("email"),
            address_key(*address_columns).alias("address"),
        )
    )
    canonical_addresses = (
        orders.where(all_not_null(["email", "address"]))
        .groupBy("email")
        .agg(F.min("address").alias("home"))
    )
    order_nodes = stage(
        salted_join(orders, canonical_addresses, ["email"], "left").withColumn(
            "node", coalesce("address", "home")
        )
    )
    components = connected_components(order_nodes.select("node", "home"))
    group_key = coalesce(
        concat(lit("address "), coalesce("component", "node")),
        concat(lit("email "), "email"),
        concat(lit("order "), "order_no"),
    )
    members = stage(
        salted_join(order_nodes, components, ["node"], "left").select(
            "order_no", group_key.alias("group")
        )
    )
    groups = members.groupBy("group").agg(
        F.min("order_no").alias("group_id"), count("*").alias("group_orders")
    )
    return salted_join(members, groups, ["group"]).drop("group")
