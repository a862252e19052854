import os
import random
from pathlib import Path

import pytest

from stockflow.operators.feeds import inbound_records
from stockflow.sources.csv_reports import report_files
from stockflow.sources.warehouse import WarehouseStreams
from stockflow.storage import Folder
from stockflow.streaming import jobs, tables
from stockflow.streaming.live_table import LiveTable
from tests.support.files import order_line, report, response
from tests.support.tables import to_multiset, read_table, serial

STREAMED_TABLES = {
    jobs.stream_upsert_order_lines: ["report_files"],
    jobs.stream_sales_report: ["workbooks"],
    jobs.stream_order_trace: ["order_docs", "order_batches"],
    jobs.stream_inbound_records: ["feed_responses"],
    jobs.stream_latest_stock: ["stock_snapshots"],
    jobs.stream_batch_balance: ["inbound_lines", "order_lines", "return_lines"],
    jobs.stream_return_alerts: ["return_lines"],
}


@pytest.mark.parametrize("job", STREAMED_TABLES, ids=lambda job: job.__name__)
def test_order_of_arrival_restarts_and_replays_do_not_matter(
    spark, awkward_dir, land, output, monkeypatch, job
):
    monkeypatch.setattr(LiveTable, "fan_in", 2)
    rows = {name: read_table(awkward_dir, name) for name in STREAMED_TABLES[job]}
    for table in rows.values():
        random.Random(11).shuffle(table)
    folder = land(
        **{
            name: read_table(awkward_dir, name)
            for name in ("products", "report_routes")
        }
    )

    def crash(_):
        raise InterruptedError(
            "stopped after storing a micro-batch, before its checkpoint"
        )

    for third in range(3):
        land(**{name: table[third::3] for name, table in rows.items()})
        if third == 1:
            with monkeypatch.context() as patch, pytest.raises(
                Exception, match="stopped after storing"
            ):
                patch.setattr(LiveTable, "_compact", crash)
                job(spark, folder, output)
        else:
            result = job(spark, folder, output)
    assert to_multiset(result) == to_multiset(job(spark, awkward_dir))
    assert any(
        path.name.startswith("0000000000-0000000001") for path in Path(output).iterdir()
    )


def test_loads_are_folded_in_tiers_and_the_cursor_never_goes_back(spark, land, output):
    for number, inbound_id in enumerate([4, 9, 4, 2, 4]):
        folder = land(
            feed_responses=[
                response(number, "0", [{"Id": inbound_id}], endpoint="inbounds")
            ]
        )
    table = tables.InboundRecords(spark, output)
    table.fan_in = 2
    assert table.cursor() is None

    sightings = inbound_records(
        WarehouseStreams(spark, folder, files_per_batch=1).table("feed_responses")
    )
    query = table.follow(sightings, interval="10 milliseconds")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert to_multiset(
        table.read().select("inbound_id", "response_id", "times_seen")
    ) == to_multiset([(4, 4, 3), (9, 1, 1), (2, 3, 1)])
    assert table.cursor() == 9
    assert len(table.published()) - len(table.superseded()) == 2


def test_unreadable_files_are_set_aside_once(spark, land, output):
    folder = land(report_files=[report("R1", [order_line()]), report("R2", status=500)])
    for _ in range(2):
        assert jobs.stream_upsert_order_lines(spark, folder, output).count() == 1
    assert tables.OrderLines(spark, output).side_output("rejected").collect() == [
        ("R2", 500, "failed")
    ]


def test_a_watched_folder_of_reports(spark, output, tmp_path):
    drop = tmp_path / "drop"
    table = tables.OrderLines(spark, output)
    drop.mkdir()
    for qty in (1, 2):
        (drop / f"report {qty}.csv").write_bytes(
            report("", [order_line(qty=qty)])["body"]
        )
        assert table.catch_up(report_files(spark, str(drop), stream=True)).select(
            "qty"
        ).collect() == [(qty,)]

    late = drop / "found years later.csv"
    late.write_bytes(
        report("", [order_line(qty=7), order_line(order_no="B", qty=8)])["body"]
    )
    os.utime(late, (10**9, 10**9))
    assert to_multiset(
        table.catch_up(report_files(spark, str(drop), stream=True)).select("qty")
    ) == to_multiset([(2,), (8,)])


def test_a_table_in_which_nothing_has_landed_yet(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        jobs.stream_latest_stock(spark, str(tmp_path))
    (tmp_path / "stock_snapshots.parquet").mkdir()
    assert jobs.stream_latest_stock(spark, str(tmp_path)).isEmpty()


def test_alerts_are_formed_from_daily_counts_without_stream_state(spark, land, output):
    def returned(day):
        return {
            "sku": "007",
            "batch": "L1",
            "qty": 2,
            "sellable": "broken",
            "return_serial": serial(f"2024-06-{day}"),
        }

    assert jobs.stream_return_alerts(
        spark, land(return_lines=[returned(16)] * 2), output
    ).isEmpty()
    alerts = jobs.stream_return_alerts(spark, land(return_lines=[returned(11)]), output)
    assert sorted(
        alerts.selectExpr("day(window_start)", "line_count", "qty").collect()
    ) == [(10, 3, 6), (11, 3, 6)]
    table = tables.ReturnAlerts(spark, output)
    assert to_multiset(table.side_output("alerts", last_only=True)) == to_multiset(
        alerts
    )
    assert table.side_output("rows").count() == 2
    assert not Path(output, "_checkpoint", "state").exists()


def test_reading_lists_few_of_the_past_micro_batches(spark, output, monkeypatch):
    table = tables.BatchBalances(spark, output)
    for first, last in [
        *((number, number) for number in range(1025)),
        (0, 511),
        (512, 1023),
    ]:
        name = f"{first:010d}-{last:010d}-made-up"
        markers = Path(
            output, "_published", "00/00/00", f"{last // 100:02d}", f"{last % 100:02d}"
        )
        markers.mkdir(parents=True, exist_ok=True)
        (markers / name).touch()
    listed, names = [], Folder.names
    monkeypatch.setattr(
        Folder, "names", lambda folder: listed.extend(found := names(folder)) or found
    )
    assert [span[:2] for span in table._current()] == [
        (0, 511),
        (512, 1023),
        (1024, 1024),
    ]
    assert len(listed) < 50
