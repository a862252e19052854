from datetime import date, datetime

import pytest

from stockflow import cli
from stockflow.plans import defaults
from stockflow.statements import load_statements


def test_passes_options_to_job_and_saves_result(spark, sample_dir, output):
    cli.main(["top_return_causes", sample_dir, "--places", "1", "--save", output])
    assert spark.read.parquet(output).select("place").distinct().collect() == [(1,)]


def test_prints_result_by_default(spark, sample_dir, capsys):
    cli.main(
        [
            "stock_mutation",
            sample_dir,
            "--as-of",
            "2024-03-06",
            "--duplicates",
            "sum",
            "--show",
            "2",
        ]
    )
    assert "opening_qty" in capsys.readouterr().out


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in [*cli.get_jobs(), *load_statements()])


def test_defaults_to_current_week(spark, land, output):
    monday = datetime.fromisocalendar(*date.today().isocalendar()[:2], 1)
    cli.main(
        [
            "stock_mutation",
            land(stock_snapshots=[{"snapshot_ts": monday, "qty": 3}]),
            "--save",
            output,
        ]
    )
    assert spark.read.parquet(output).collect() == [(None, None, 3, 0, -3)]


def test_default_dates_preserve_offset_from_as_of_date():
    assert all(
        original == shifted
        for original, shifted in defaults.shift_default_dates(
            date.fromisoformat(defaults.AS_OF)
        ).items()
    )
    assert (
        defaults.shift_default_dates(date(2025, 1, 1))[defaults.AUDIT_SINCE]
        == "2024-11-01"
    )
