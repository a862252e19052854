"""Every job with a SQL statement must return the same rows as that statement does in DuckDB."""

import pytest

from stockflow.cli import get_jobs
from stockflow.sizes import MAX_GROUP_ROWS_CONF
from stockflow.statements import load_statements
from tests.support.tables import to_multiset, run_sql

JOBS = get_jobs()
STATEMENTS = load_statements()

# Force small tables through the skew-handling code paths for hot keys and large groups.
FORCE_SKEW_CONF = {
    MAX_GROUP_ROWS_CONF: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def assert_matches_sql(spark, job_name, folder):
    columns, expected = run_sql(folder, STATEMENTS[job_name], add_views=False)
    result_df = JOBS[job_name](spark, folder)
    assert expected, "the data gives this job nothing to do"
    assert result_df.columns == columns
    assert to_multiset(result_df) == to_multiset(expected)


@pytest.mark.parametrize(
    "name",
    [
        "history_reports",
        "order_line_history",
        "allocate_open_orders",
        "batch_return_rates",
        "expiry_waste_projection",
        "upsert_order_lines",
        "duplicate_order_lines",
        "collect_order_ids",
        "returns_matched_to_orders",
    ],
)
def test_job_matches_sql_with_forced_skew_handling(spark, configure, awkward_dir, name):
    configure(FORCE_SKEW_CONF)
    assert_matches_sql(spark, name, awkward_dir)


@pytest.mark.parametrize(
    "name", ["recipient_groups", "restock_prediction", "infer_missing_batches"]
)
def test_salting_preserves_results_of_jobs_without_sql(
    spark, configure, awkward_dir, name
):
    unsalted = to_multiset(JOBS[name](spark, awkward_dir))
    configure(FORCE_SKEW_CONF)
    assert unsalted and to_multiset(JOBS[name](spark, awkward_dir)) == unsalted
