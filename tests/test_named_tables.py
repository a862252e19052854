import uuid
from datetime import date, datetime

import pytest

from stockflow.operators.merge import MergeConflictError
from stockflow.plans import intake, order_lines, publishing, stock, trace
from stockflow.plans.steps.order_line_steps import select_columns
from stockflow.sources.warehouse import MissingColumnError, Warehouse
from stockflow.statements import load_statements
from tests.support import by_hand
from tests.support.files import (
    build_batch_document,
    order_doc,
    order_line,
    page,
    report,
    response,
    workbook,
)
from tests.support.tables import to_multiset, read_table, run_sql


@pytest.fixture
def database(spark, tmp_path):
    name = f"test_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{tmp_path / 'data base'}'")
    return name


@pytest.fixture
def sources(spark, land, database):
    """Register small source tables in the test database, with a stock snapshot on Monday of the current week."""
    conflicting_lines = [
        order_line(order_no="split", status=status) for status in ("queued", "blocked")
    ]
    input_dir = land(
        stock_snapshots=[
            {
                "snapshot_ts": datetime.fromisocalendar(
                    *date.today().isocalendar()[:2], 1
                ),
                "qty": 3,
            }
        ],
        workbooks=[
            workbook("a", "orders", [order_line(), order_line(order_no="split")]),
            workbook("b", "orders", content=b"?"),
        ],
        report_files=[
            report("R", [order_line(qty=5), *conflicting_lines]),
            report("S", status=500),
        ],
        order_pages=[page(1, 0, ["A"])],
        order_docs=[response(1, "A", order_doc("a", CountryCode="NL"))],
        order_batches=[response(1, "A", build_batch_document(("007", -2, "L1")))],
        products=[{"sku": "007", "product_name": "Tonic"}],
    )
    for name in publishing.SOURCE_TABLES:
        spark.catalog.createTable(f"{database}.{name}", f"{input_dir}/{name}.parquet")
    return {name: f"{database}.{name}" for name in publishing.SOURCE_TABLES}


def test_control_totals_match_individual_jobs(spark, awkward_dir):
    def run_reference_query(name):
        columns, rows = run_sql(awkward_dir, load_statements()[name], add_views=False)
        return [dict(zip(columns, row)) for row in rows]

    reloaded_lines = by_hand.consolidate(
        by_hand.read_workbook_lines(awkward_dir, "orders")
    )
    targets = {
        "stock": (run_reference_query("stock_statement"), "section", "product", "qty"),
        "orders": (
            [
                dict(zip(order_line(), row))
                for row in by_hand.merge(
                    reloaded_lines, read_table(awkward_dir, "report_files")
                )
            ],
            *("status", "sku", "qty"),
        ),
        "trace": (
            run_reference_query("order_batch_trace"),
            "country",
            "sku",
            "quantity",
        ),
    }
    assert to_multiset(
        publishing.publish_named_tables(spark, awkward_dir)
    ) == to_multiset(
        [
            (target, *key, len(group), sum(row[qty_col] or 0 for row in group))
            for target, (rows, category_col, item_col, qty_col) in targets.items()
            for key, group in by_hand.group_by(rows, [category_col, item_col]).items()
        ]
    )


def test_rerun_without_valid_workbook_preserves_orders_and_appends_trace(
    spark, sources, database
):
    targets = [f"{database}.{name}" for name in ("stock", "orders", "trace")]
    publishing.publish_tables(spark, sources, *targets)
    counts = {
        name: spark.table(f"{database}.orders_{name}").count()
        for name in ("rejected_workbooks", "rejected", "conflicts")
    }
    assert counts == {"rejected_workbooks": 1, "rejected": 1, "conflicts": 2}

    spark.table(sources["workbooks"]).where("length(file_bytes) = 1").createTempView(
        f"{database}_junk"
    )
    assert to_multiset(
        publishing.publish_tables(
            spark, sources | {"workbooks": f"{database}_junk"}, *targets
        )
    ) == to_multiset(
        [
            ("stock", "opening", None, 1, 3),
            ("stock", "change", None, 1, -3),
            ("stock", "closing", None, 1, 0),
            ("orders", "shipped", "007", 2, 6),
            ("trace", "NL", "007", 2, 4),
        ]
    )


def test_jobs_accept_catalog_names_and_failed_merge_leaves_target_unchanged(
    spark, sources, database
):
    catalog_source = f"catalog:{database}"
    lines_table = f"{database}.lines"
    order_lines.reload_order_lines(spark, catalog_source).write.saveAsTable(lines_table)
    with pytest.raises(MergeConflictError):
        order_lines.upsert_order_lines(
            spark, catalog_source, f"catalog:{lines_table}", strict=True
        )
    assert to_multiset(spark.table(lines_table).select("qty")) == to_multiset(
        [(1,), (1,)]
    )
    order_lines.upsert_order_lines(spark, catalog_source, f"catalog:{lines_table}")
    assert to_multiset(spark.table(lines_table).select("qty")) == to_multiset(
        [(1,), (5,)]
    )

    trace.order_batch_trace(spark, catalog_source, f"{catalog_source}.traced")
    assert spark.table(f"{database}.traced").count() == 1
    with pytest.raises(ValueError, match="other columns"):
        stock.stock_statement(spark, catalog_source, f"catalog:{lines_table}")


def test_missing_column_raises_before_any_write(spark, sources, database):
    spark.table(sources["products"]).drop("product_name").write.saveAsTable(
        f"{database}.bare"
    )
    with pytest.raises(
        MissingColumnError, match=f"{database}.bare lacks the column product_name"
    ):
        publishing.publish_tables(
            spark,
            sources | {"products": f"{database}.bare"},
            *(f"{database}.{name}" for name in "abc"),
        )
    assert not spark.catalog.tableExists(f"{database}.a")


@pytest.mark.parametrize("job", [select_columns, intake.source_table_audit])
def test_missing_parquet_column_raises_instead_of_reading_nulls(
    spark, awkward_dir, output, job
):
    Warehouse(spark, awkward_dir).table("order_lines").drop("batch").write.parquet(
        f"{output}/order_lines.parquet"
    )
    with pytest.raises(MissingColumnError, match="order_lines lacks the column batch"):
        job(spark, output)
