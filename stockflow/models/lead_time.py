"""Predict the lead time in days from order placement to first shipment.

The model is a linear regression on order hour, weekday and line count, all known when the order is
placed. Orders with identical features and lead time are aggregated into one row, weighted by count.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    datediff,
    floor,
    greatest,
    least,
    lit,
    percentile,
    pmod,
    sequence,
    transform,
    weekday,
    when,
)

from stockflow.functions.dates import DateLike, as_date
from stockflow.storage import stage

# Feature name -> number of categories, indexed from 0.
_FEATURE_CARDINALITIES = {"hour": 24, "weekday": 7, "size": 12}

# Lead times are clipped to these quantiles so that backorders and bad dates do not skew the fit.
_LEAD_TIME_QUANTILE_BOUNDS = [0.02, 0.95]


def predict_lead_times(order_lines: DataFrame, split: DateLike) -> DataFrame:
    """Train on shipped orders dated before ``split`` and return ``predicted_days`` for orders on or after it."""
    orders = stage(_aggregate_orders(order_lines))
    is_before_split = col("order_date") < lit(as_date(split))
    prediction = _fit_model(
        orders.where(is_before_split & col("actual_days").isNotNull())
    )
    return orders.where(~is_before_split).select(
        "order_no", "order_date", "actual_days", prediction.alias("predicted_days")
    )


def _aggregate_orders(order_lines: DataFrame) -> DataFrame:
    order_date = F.min("order_date")
    order_serial = F.min(when(col("order_date").isNotNull(), col("order_serial")))
    return (
        order_lines.where(col("order_no").isNotNull())
        .groupBy("order_no")
        .agg(
            order_date.alias("order_date"),
            datediff(F.min("ship_date"), order_date).alias("actual_days"),
            pmod(floor(order_serial * 24), lit(24)).cast("int").alias("hour"),
            weekday(order_date).alias("weekday"),
            (least(count("*"), lit(_FEATURE_CARDINALITIES["size"])) - 1)
            .cast("int")
            .alias("size"),
        )
        .where(col("order_date").isNotNull())
    )


def _fit_model(orders: DataFrame) -> Column:
    """Fit the regression and return its prediction as a column expression over the features."""
    order_counts = orders.groupBy(*_FEATURE_CARDINALITIES, "actual_days").count()
    lower_bound, upper_bound = order_counts.agg(
        percentile("actual_days", _LEAD_TIME_QUANTILE_BOUNDS, col("count"))
    ).first()[0] or (0, 0)
    if lower_bound == upper_bound:
        return lit(float(upper_bound))
    training_df = order_counts.select(
        array_to_vector(concat(*map(_one_hot, _FEATURE_CARDINALITIES))).alias(
            "features"
        ),
        least(greatest("actual_days", lit(lower_bound)), lit(upper_bound)).alias(
            "label"
        ),
        "count",
    )
    model = LinearRegression(weightCol="count", regParam=0.01, solver="normal").fit(
        training_df
    )
    prediction = lit(model.intercept)
    coefficients = model.coefficients.toArray().tolist()
    for feature, cardinality in _FEATURE_CARDINALITIES.items():
        prediction += lit(coefficients[:cardinality])[col(feature)]
        coefficients = coefficients[cardinality:]
    return prediction


def _one_hot(feature: str) -> Column:
    categories = sequence(lit(0), lit(_FEATURE_CARDINALITIES[feature] - 1))
    return transform(
        categories, lambda category: (category == col(feature)).cast("double")
    )
