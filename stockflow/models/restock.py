"""Predict the probability that a return is restocked.

The estimate is the historical restock rate with hierarchical smoothing over three levels: overall,
per cause, and per cause and SKU. Each level uses the previous one as its prior, and groups with
fewer lines shrink more toward it, so rare and unseen values fall back smoothly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from stockflow.functions.dates import DateLike, as_date
from stockflow.functions.quantities import total
from stockflow.functions.text import is_restocked, extract_main_cause
from stockflow.operators.joins import join_on, salted_join
from stockflow.storage import stage

# Each level's grouping keys and prior weight (the line count at which it weighs as much as its prior).
_SMOOTHING_LEVELS = [(["cause"], 4), (["cause", "sku"], 100)]


def predict_restocking(return_lines: DataFrame, split: DateLike) -> DataFrame:
    """Train on inspected returns before ``split`` and predict a ``probability`` for returns on or after it."""
    lines = return_lines.withColumns(
        {"cause": extract_main_cause("return_cause"), "restocked": is_restocked()}
    )
    is_before_split = col("return_date") < lit(as_date(split))
    label = when(is_before_split, col("restocked"))
    # One row per cause and SKU, including pairs that only occur after training and so have no labels.
    label_counts = stage(
        lines.groupBy("cause", "sku").agg(
            count(label).alias("inspected"), count_if(label).alias("passed")
        )
    )
    overall_rate = label_counts.agg(
        (total("passed") + 1) / (total("inspected") + 2)
    ).first()[0]
    model = label_counts.select("cause", "sku", lit(overall_rate).alias("probability"))
    for keys, prior_weight in _SMOOTHING_LEVELS:
        level_counts = label_counts.groupBy(*keys).agg(
            F.sum("inspected").alias("inspected"), F.sum("passed").alias("passed")
        )
        smoothed_rate = (col("passed") + prior_weight * col("probability")) / (
            col("inspected") + prior_weight
        )
        model = join_on(model, level_counts, keys).select(
            "cause", "sku", smoothed_rate.alias("probability")
        )
    predictions = salted_join(
        lines.where(~is_before_split), stage(model), ["cause", "sku"]
    )
    return predictions.select(
        "order_id",
        "return_date",
        "sku",
        "batch",
        "qty",
        "return_cause",
        "restocked",
        "probability",
    )
