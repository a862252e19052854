"""Daily demand forecast per SKU.

Daily units are dominated by a few large order lines, so the model forecasts the line count and
converts it to units. Three components are fitted on data pooled across all SKUs:

* autoregressive coefficients for each forecast week, applied to recent weekly deviations from the
  SKU's long-run mean;
* day-of-week seasonality, as each day's share of the weekly line count;
* a median-to-mean ratio per volume bucket, because the median minimizes absolute error.
"""

from __future__ import annotations

import math
from datetime import timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    datediff,
    explode,
    floor,
    get,
    greatest,
    isnotnull,
    lit,
    log2,
    map_from_entries,
    median,
    percentile_approx,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    try_divide,
)

from stockflow.functions.dates import Period, is_serial_in_period
from stockflow.functions.quantities import coalesce_zero
from stockflow.functions.text import is_cancelled
from stockflow.storage import stage

BASELINE_DAYS = 28
_LAGS = 3


def forecast(
    order_lines: DataFrame, training: Period, horizon_days: int = 28
) -> DataFrame:
    """Return daily actual, baseline and forecast units over the horizon for SKUs with training demand."""
    training_days = (training.end - training.start).days + 1
    if training_days < BASELINE_DAYS:
        raise ValueError(f"Training needs at least {BASELINE_DAYS} days.")
    series = stage(
        _build_demand_series(order_lines, training, training_days, horizon_days)
    )
    # Both lookup tables are safe to broadcast: one row per weekday, and one row per power of two.
    weekday_shares = broadcast(_compute_weekday_shares(series))
    median_ratios = broadcast(_compute_median_ratios(series, weekday_shares))

    coefficients = _fit_autoregression(series, math.ceil(horizon_days / 7))
    day = col("day")
    mean, deviations = _mean_and_lag_deviations(size("weekly_lines"))
    lag_weights = lit(coefficients)[floor(day / 7).cast("int")]
    weekly_lines = greatest(
        mean
        + sum(lag_weights[lag] * deviation for lag, deviation in enumerate(deviations)),
        lit(0),
    )
    future = series.select("*", posexplode("future_qty").alias("day", "actual_qty"))
    return (
        _add_expected_demand(future, weekly_lines, weekday_shares)
        .join(median_ratios, "volume", "left")
        .select(
            "sku",
            date_add(lit(training.end), day + 1).alias("demand_date"),
            "actual_qty",
            "baseline_qty",
            (col("mean_qty") * coalesce("typical", lit(1.0))).alias("forecast_qty"),
        )
    )


def _build_demand_series(
    order_lines: DataFrame, training: Period, training_days: int, horizon_days: int
) -> DataFrame:
    """Return one row per SKU with daily demand arrays for the complete training weeks and the horizon."""
    full_period = Period(training.start, training.end + timedelta(days=horizon_days))
    is_valid_line = col("sku").isNotNull() & (col("qty") > 0) & ~is_cancelled()
    daily_demand = (
        order_lines.where(
            is_valid_line & is_serial_in_period(col("order_serial"), full_period)
        )
        .groupBy("sku", datediff("order_date", lit(training.start)).alias("day"))
        .agg(
            struct(count("*").alias("lines"), F.sum("qty").alias("qty")).alias("demand")
        )
        .groupBy("sku")
        .agg(
            map_from_entries(collect_list(struct("day", "demand"))).alias("on"),
            F.min("day").alias("first"),
        )
        .where(col("first") < training_days)
    )

    def daily_values(measure: str, start: int, end: int) -> Column:
        return transform(
            sequence(lit(start), lit(end - 1)),
            lambda day: coalesce_zero(col("on")[day][measure]),
        )

    weeks = sequence(lit(0), lit(training_days // 7 - 1))
    return daily_demand.select(
        "sku",
        daily_values("lines", training_days % 7, training_days).alias("daily_lines"),
        daily_values("qty", training_days % 7, training_days).alias("daily_qty"),
        daily_values("qty", training_days, training_days + horizon_days).alias(
            "future_qty"
        ),
        (
            _array_sum(daily_values("qty", 0, training_days))
            / _array_sum(daily_values("lines", 0, training_days))
        ).alias("units_per_line"),
        (
            _array_sum(
                daily_values("qty", training_days - BASELINE_DAYS, training_days)
            )
            / BASELINE_DAYS
        ).alias("baseline_qty"),
    ).withColumn(
        "weekly_lines",
        transform(
            weeks, lambda week: _array_sum(F.slice("daily_lines", week * 7 + 1, 7))
        ),
    )


def _mean_and_lag_deviations(known_weeks: Column) -> tuple[Column, list[Column]]:
    """Return the mean of the first ``known_weeks`` weeks and the deviations of their last ``_LAGS`` weeks."""
    mean = _array_sum(F.slice("weekly_lines", 1, known_weeks)) / known_weeks
    return mean, [
        get("weekly_lines", known_weeks - 1 - lag) - mean for lag in range(_LAGS)
    ]


def _fit_autoregression(series: DataFrame, horizon_weeks: int) -> list[list[float]]:
    """Fit lag coefficients per forecast week by weighted least squares over all SKUs and past weeks."""
    known_weeks = col("known_weeks")
    mean, deviations = _mean_and_lag_deviations(known_weeks)
    target = get("weekly_lines", known_weeks + col("ahead")) - mean
    # Use inverse-variance weights, since the variance of a count is proportional to its mean.
    weight = try_divide(lit(1.0), _array_sum(col("weekly_lines")))
    examples = (
        series.withColumn(
            "known_weeks", explode(sequence(lit(_LAGS), size("weekly_lines") - 1))
        )
        .withColumn("ahead", explode(sequence(lit(0), lit(horizon_weeks - 1))))
        .select(
            "ahead", weight.alias("weight"), array(*deviations, target).alias("terms")
        )
    )
    terms = [col("terms")[i] for i in range(_LAGS + 1)]
    moments = array(
        *(F.sum(col("weight") * left * right) for left in terms[:-1] for right in terms)
    )
    normal_equations = (
        examples.where(terms[-1].isNotNull() & isnotnull("weight"))
        .groupBy("ahead")
        .agg(moments)
    )

    coefficients = np.zeros((horizon_weeks, _LAGS))
    for weeks_ahead, sums in normal_equations.collect():
        augmented_matrix = np.reshape(sums, (_LAGS, _LAGS + 1))
        coefficients[weeks_ahead] = np.linalg.lstsq(
            augmented_matrix[:, :-1], augmented_matrix[:, -1], rcond=1e-6
        )[0]
    return coefficients.tolist()


def _compute_weekday_shares(series: DataFrame) -> DataFrame:
    """Compute each weekday's share of weekly lines, using the median to be robust to promotion days."""
    day = col("day")
    weekly_total = F.sum("lines").over(Window.partitionBy(floor(day / 7)))
    return (
        series.select(posexplode("daily_lines").alias("day", "lines"))
        .groupBy("day")
        .agg(F.sum("lines").alias("lines"))
        .select(
            (day % 7).alias("day_of_week"),
            try_divide("lines", weekly_total).alias("share"),
        )
        .groupBy("day_of_week")
        .agg(coalesce_zero(median("share")).alias("share"))
    )


def _compute_median_ratios(series: DataFrame, weekday_shares: DataFrame) -> DataFrame:
    """Compute the median ratio of actual to expected daily units per volume bucket."""
    history = series.select("*", posexplode("daily_qty").alias("day", "qty"))
    return (
        _add_expected_demand(
            history,
            get("weekly_lines", floor(col("day") / 7).cast("int")),
            weekday_shares,
        )
        .where(col("mean_qty") > 0)
        .groupBy("volume")
        .agg(percentile_approx(try_divide("qty", "mean_qty"), 0.5).alias("typical"))
    )


def _add_expected_demand(
    daily_df: DataFrame, weekly_lines: Column, weekday_shares: DataFrame
) -> DataFrame:
    """Add each day's expected units (``mean_qty``) and ``volume`` bucket from its weekly line count."""
    lines = col("lines")
    return (
        daily_df.withColumn("day_of_week", col("day") % 7)
        .join(weekday_shares, "day_of_week")
        .withColumn("lines", weekly_lines * col("share"))
        .withColumns(
            {"mean_qty": lines * col("units_per_line"), "volume": floor(log2(lines))}
        )
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
