import re

import pytest

from stockflow import storage


@pytest.fixture(autouse=True)
def few_partitions(configure):
    configure({"spark.sql.shuffle.partitions": "3"})


@pytest.fixture
def assert_native(monkeypatch):
    """Assert that the plans of a result and its materialized intermediates contain no Python or RDD operators."""
    stored_dfs, original_store = [], storage.store
    monkeypatch.setattr(
        storage,
        "store",
        lambda rows, path: stored_dfs.append(rows) or original_store(rows, path),
    )

    def check_plans(result_df):
        for df in (*stored_dfs, result_df):
            assert not re.search(
                "Python|Pandas|InArrow|RDD",
                df._jdf.queryExecution().analyzed().toString(),
            )

    return check_plans
