"""Tests that compare approximate aggregates with exact results and evaluate models on holdout data."""

import math
from datetime import date
from statistics import fmean

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_trunc, datediff, lit, when

from stockflow.functions.dates import SERIAL_EPOCH, Period
from stockflow.models.demand import forecast
from stockflow.models.lead_time import predict_lead_times
from stockflow.models.restock import predict_restocking
from stockflow.plans import orders, recall, returns
from stockflow.sources.warehouse import Warehouse
from stockflow.storage import stage
from tests.support.tables import to_multiset, run_sql, serial


@pytest.fixture(scope="session")
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(params=["large_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_recipient_reach_is_within_five_percent(spark, folder):
    _, exact = run_sql(
        folder,
        """
        SELECT sku, date_trunc('month', ship_date)::DATE AS month, count(*), count(DISTINCT lower(trim(email)))
        FROM plain_order_lines JOIN current_orders ON request_key = order_no
        WHERE sku IS NOT NULL AND ship_date IS NOT NULL AND trim(email) <> ''
        GROUP BY GROUPING SETS ((sku, month), (sku))""",
    )
    estimates = {
        row[:3]: row.recipients
        for row in recall.approx_recipient_reach(spark, folder).collect()
    }
    assert estimates.keys() == {row[:3] for row in exact}
    assert all(
        abs(estimates[row[:3]] - row[3]) <= max(2, 0.05 * row[3]) for row in exact
    )


def test_lead_time_quantile_rank_error_is_within_half_a_percent(spark, folder):
    lead_times_by_sku = dict(
        run_sql(
            folder,
            """
        SELECT sku, list_sort(list(ship_serial - order_serial)) FROM dated_order_lines
        WHERE sku IS NOT NULL AND order_date IS NOT NULL AND ship_date IS NOT NULL AND ship_serial >= order_serial
        GROUP BY sku""",
        )[1]
    )
    for sku, count, *estimates in orders.approx_lead_time_quantiles(
        spark, folder
    ).collect():
        lead_times = lead_times_by_sku.pop(sku)
        assert count == len(lead_times) and estimates == sorted(estimates)
        for p, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(math.floor((p - 0.005) * count), 1)
            max_rank = min(math.ceil((p + 0.005) * count), count)
            assert lead_times[min_rank - 1] <= estimate <= lead_times[max_rank - 1]
    assert not lead_times_by_sku


def test_forecast_actuals_and_baseline_match_sql(spark, folder):
    _, expected = run_sql(
        folder,
        """
        WITH demand AS (
            FROM plain_order_lines WHERE sku IS NOT NULL AND qty > 0 AND status IS DISTINCT FROM 'cancelled'),
        trained AS (
            SELECT sku, coalesce(sum(qty) FILTER (order_date >= DATE '2024-05-06'), 0) / 28 AS baseline FROM demand
            WHERE order_date BETWEEN DATE '2024-01-01' AND DATE '2024-06-02' GROUP BY sku)
        SELECT sku, order_date, coalesce(sum(qty), 0), baseline
        FROM (SELECT *, DATE '2024-06-03' + unnest(range(28))::INT AS order_date FROM trained)
        LEFT JOIN demand USING (sku, order_date) GROUP BY ALL""",
    )
    rows = orders.demand_forecast(spark, folder).collect()
    assert to_multiset([row[:4] for row in rows]) == to_multiset(expected)
    assert all(0 <= row.forecast_qty < math.inf for row in rows)


def test_forecast_beats_baseline_without_data_leakage(spark, large_dir):
    rows = orders.demand_forecast(spark, large_dir).collect()
    total_abs_error = sum(abs(row.forecast_qty - row.actual_qty) for row in rows)
    assert total_abs_error < sum(abs(row.baseline_qty - row.actual_qty) for row in rows)

    train_period = Period(date(2024, 1, 1), date(2024, 6, 2))
    train_only_forecast_df = forecast(
        Warehouse(spark, large_dir)
        .order_lines()
        .where(col("order_date") <= train_period.end),
        train_period,
    )
    assert {
        row[:2]: row.forecast_qty for row in train_only_forecast_df.collect()
    } == pytest.approx({row[:2]: row[4] for row in rows})


def test_forecast_beats_baseline_by_ten_percent_on_a_million_lines(spark, large_dir):
    # Generate synthetic demand at 10x the sample volume: keep its order dates and resample items within each week.
    week = date_trunc("week", "order_date").alias("week")
    lines_df = (
        Warehouse(spark, large_dir)
        .order_lines()
        .where("year(order_date) = 2024")
        .select("*", week)
    )
    items_df = lines_df.selectExpr(
        "week",
        "sku",
        "qty",
        "status",
        "row_number() OVER (PARTITION BY week ORDER BY sku, qty, status) AS n",
    )
    line_counts_df = (
        lines_df.groupBy("week", "order_date")
        .count()
        .join(lines_df.groupBy("week").agg(F.count("*").alias("goods")), "week")
    )
    draws_df = line_counts_df.selectExpr(
        "*", "explode(sequence(1, 10 * count)) AS draw"
    )
    demand_df = stage(
        draws_df.selectExpr(
            "week", "order_date", "pmod(xxhash64(order_date, draw), goods) + 1 AS n"
        ).join(items_df, ["week", "n"])
    )

    train_period = Period(date(2024, 1, 1), date(2024, 6, 2))
    assert demand_df.where(col("order_date").between(*train_period)).count() > 1_000_000
    order_serial = datediff("order_date", lit(str(SERIAL_EPOCH)))
    rows = forecast(
        demand_df.withColumn("order_serial", order_serial), train_period
    ).collect()
    total_abs_error = sum(abs(row.forecast_qty - row.actual_qty) for row in rows)
    assert total_abs_error <= 0.9 * sum(
        abs(row.baseline_qty - row.actual_qty) for row in rows
    )


def test_forecast_learns_weekly_seasonality(spark, land):
    lines_per_weekday = [5, 3, 3, 3, 2, 0, 1]
    input_dir = land(
        order_lines=[
            {"sku": "007", "qty": 2, "order_serial": serial("2024-01-01") + day}
            for day in range(182)
            for _ in range(lines_per_weekday[day % 7])
        ]
    )
    rows = orders.demand_forecast(
        spark, input_dir, "2024-01-03", "2024-05-30", horizon_days=10
    ).collect()
    assert len(rows) == 10
    assert [row.forecast_qty for row in rows] == pytest.approx(
        [row.actual_qty for row in rows]
    )


def test_predicts_restock_probability_for_every_holdout_return(spark, folder):
    rows = returns.restock_prediction(spark, folder).collect()
    _, expected = run_sql(
        folder,
        """
        SELECT order_id, return_date, sku, batch, qty, return_cause, restocked
        FROM dated_return_lines WHERE return_date >= DATE '2024-05-01'""",
    )
    assert to_multiset([row[:-1] for row in rows]) == to_multiset(expected)
    assert all(0 <= row.probability <= 1 for row in rows)


def test_restock_model_beats_base_rate_without_label_leakage(spark, sample_dir):
    rows = returns.restock_prediction(spark, sample_dir).collect()
    base_rate_query = "SELECT avg(restocked::INT) FROM dated_return_lines WHERE return_date < DATE '2024-05-01'"
    [(base_rate,)] = run_sql(sample_dir, base_rate_query)[1]
    labeled_rows = [row for row in rows if row.restocked is not None]
    brier_score = fmean((row.probability - row.restocked) ** 2 for row in labeled_rows)
    assert brier_score <= 0.75 * fmean(
        (base_rate - row.restocked) ** 2 for row in labeled_rows
    )

    masked_label = when(col("return_date") < "2024-05-01", col("sellable"))
    masked_predictions_df = predict_restocking(
        Warehouse(spark, sample_dir)
        .return_lines()
        .withColumn("sellable", masked_label),
        "2024-05-01",
    )
    assert to_multiset(masked_predictions_df.drop("restocked")) == to_multiset(
        [(*row[:-2], row.probability) for row in rows]
    )


def test_predicts_lead_time_for_every_holdout_order(spark, folder):
    rows = orders.ship_lead_prediction(spark, folder, split="2024-01-01").collect()
    _, expected = run_sql(
        folder,
        """
        SELECT order_no, min(order_date), min(ship_date) - min(order_date) FROM plain_order_lines
        WHERE order_no IS NOT NULL GROUP BY 1 HAVING min(order_date) >= DATE '2024-01-01'""",
    )
    assert to_multiset([row[:3] for row in rows]) == to_multiset(expected)
    assert all(math.isfinite(row.predicted_days) for row in rows)


def test_lead_time_model_beats_training_mean_without_label_leakage(spark, sample_dir):
    rows = orders.ship_lead_prediction(spark, sample_dir).collect()
    [(train_mean,)] = run_sql(
        sample_dir,
        """
        SELECT avg(days) FROM (
            SELECT min(ship_date) - min(order_date) AS days FROM plain_order_lines
            WHERE order_no IS NOT NULL GROUP BY order_no HAVING min(order_date) < DATE '2024-05-01')""",
    )[1]
    labeled_rows = [row for row in rows if row.actual_days is not None]
    mae = fmean(abs(row.predicted_days - row.actual_days) for row in labeled_rows)
    assert mae <= 0.9 * fmean(abs(train_mean - row.actual_days) for row in labeled_rows)

    predictions = {row.order_no: row.predicted_days for row in rows}
    masked_ship_date = when(~col("order_no").isin(list(predictions)), col("ship_date"))
    lines_df = (
        Warehouse(spark, sample_dir)
        .order_lines()
        .withColumn("ship_date", masked_ship_date)
    )
    masked_predictions_df = predict_lead_times(
        lines_df.select("order_no", "order_serial", "order_date", "ship_date"),
        "2024-05-01",
    )
    assert dict(
        masked_predictions_df.select("order_no", "predicted_days").collect()
    ) == pytest.approx(predictions)
