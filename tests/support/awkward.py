"""Generate a small, random warehouse dataset with intentionally corrupted records. All data is synthetic.

Values are drawn from small pools so that nulls, duplicates, ties and boundary dates occur together.
"""

import json
import random
from datetime import date, datetime, time, timedelta

from stockflow.functions.text import RESTOCK_MARKER
from stockflow.sources.exports import ORDER_CSV_LAYOUT
from stockflow.sources.workbooks import LAYOUTS
from tests.support import files
from tests.support.tables import serial

SKUS = ["007", "007", "007", "008", "009", "Tank É", "", None]
PRODUCTS = {"007": "Tonic", "008": "Tonic", "009": "Cider É"}
DESCRIPTIONS = [
    "Tonic",
    "Tonic",
    "Tonic",
    "Tonic",
    " tonic",
    "CIDER É",
    'A "b",\nc\\',
    None,
]
BATCHES = ["L1", "L1", "L1", "L2", "L12", "NA", "", None]
TYPOS = [" l1", "L", "L123", "LI", "X99", " "]
ORDER_IDS = [f"A{number}" for number in range(12)]
STATUSES = ["shipped", "shipped", "shipped", "queued", "cancelled", None]
DISPOSITIONS = [
    RESTOCK_MARKER,
    f"Seen. {RESTOCK_MARKER}",
    RESTOCK_MARKER.upper(),
    "Written off",
    None,
]
RETURN_REASONS = [
    "tastes off",
    "tastes off: sour",
    " Tastes Off ",
    "bottle leaking",
    "late",
    ":",
    "",
    None,
]
MALFORMED_JSON_BODIES = [
    None,
    "",
    " \n",
    "null",
    "{}",
    "[ ]",
    "7",
    '[{"Id":1}',
    '{"a":1} x',
    "[1] [2]",
    "{'a':1}",
]
SAMPLE_DATES = [date(2024, 6, 10) + timedelta(days=offset) for offset in range(24)]
EXPIRY_DATES = [
    date(2024, 6, 20),
    date(2024, 6, 23),
    date(2024, 7, 23),
    date(2024, 7, 24),
    date(2025, 1, 1),
]


def tables(seed):
    return _EdgeCaseGenerator(seed).tables()


class _EdgeCaseGenerator(random.Random):
    def tables(self):
        return {
            "products": [
                {"sku": sku, "product_name": name} for sku, name in PRODUCTS.items()
            ],
            "report_routes": list(self.routes()),
            "order_lines": self.with_repeats(self.order_line, 400),
            "inbound_lines": self.with_repeats(self.inbound_line, 50),
            "return_lines": self.with_repeats(self.return_line, 200),
            "stock_snapshots": self.with_repeats(self.snapshot, 400),
            "workbooks": [self.workbook(index) for index in range(24)],
            "report_files": [self.report(index) for index in range(14)],
            "order_pages": [
                row for run_id in range(12) for row in self.listing(run_id)
            ],
            "order_docs": [
                self.response(index, self.choice(ORDER_IDS[1:]), self.order_doc())
                for index in range(30)
            ],
            "order_batches": [
                self.response(index, self.choice(ORDER_IDS[:-1]), self.batches())
                for index in range(30)
            ],
            "feed_responses": [self.poll(index) for index in range(60)],
        }

    def with_repeats(self, make_row, count):
        rows = [make_row() for _ in range(count)]
        return rows + self.choices(rows, k=count // 5)

    def maybe(self, value, probability=0.9):
        return value if self.random() < probability else None

    def serial(self, dates, valid_probability=0.9):
        invalid_serial = self.choice([None, None, float("nan"), 20240315.0, -700000.0])
        return (
            serial(self.choice(dates)) + self.choice([0, 0.5, 0.999])
            if self.random() < valid_probability
            else invalid_serial
        )

    def moment(self, dates=SAMPLE_DATES):
        return datetime.combine(
            self.choice(dates), self.choice([time.min, time(6), time.max])
        )

    def goods(self, batches=BATCHES * 4 + TYPOS):
        return {
            "sku": self.choice(SKUS),
            "description": self.choice(DESCRIPTIONS),
            "batch": self.choice(batches),
            "qty": self.choice([1, 1, 2, 3, 12, 0, -2, None]),
            "best_before_serial": self.serial(EXPIRY_DATES[-2:], 0.6),
            "loaded_at": self.moment(),
        }

    def order_line(self):
        return self.goods() | {
            "order_no": self.choice([*ORDER_IDS, "", None]),
            "order_serial": self.serial(
                [date(2023, 12, 30), date(2024, 3, 5), *SAMPLE_DATES[:9:4]]
            ),
            "ship_serial": self.serial(
                [date(2024, 5, 25), date(2024, 5, 26), *SAMPLE_DATES], 0.75
            ),
            "status": self.choice(STATUSES),
        }

    def inbound_line(self):
        return self.goods(BATCHES) | {
            "inbound_serial": self.serial(SAMPLE_DATES),
            "best_before_serial": self.serial(EXPIRY_DATES + EXPIRY_DATES[2:] * 2, 0.8),
        }

    def return_line(self):
        return self.goods() | {
            "order_id": self.choice([*ORDER_IDS, "Z", None]),
            "return_serial": self.serial([date(2024, 4, 30), *SAMPLE_DATES]),
            "sellable": self.choice(DISPOSITIONS),
            "return_cause": self.choice(RETURN_REASONS),
        }

    def snapshot(self):
        return {
            "snapshot_ts": self.maybe(
                self.moment(
                    [day for day in SAMPLE_DATES if day.day not in (13, 19, 30)]
                ),
                0.97,
            ),
            "product": self.choice(
                ["Tonic", "Tonic", "Tonic", "Cider É", "Tank É", "", None]
            ),
            "batch": self.choice(BATCHES),
            "qty": self.choice([5, 5, 6, 8, 20, 300, 0, -7, None]),
        }

    def routes(self):
        rules = [
            ("Tonic", "description", "Tonic"),
            ("Tonic 50/50", "sku", "007"),
            ("Cidré", "description", "Cider É"),
            ("Tank", "sku", "Tank É"),
            ("Unnamed", "description", ""),
            ("No SKU", "sku", ""),
            ("Empty", "sku", "none"),
            ("Bad rule", "batch", "L1"),
        ]
        for report in ("sales", "inbound", "returns"):
            for tab_order, rule in enumerate(rules):
                yield {
                    "report": report,
                    "tab_order": tab_order,
                    **dict(zip(("tab", "match_on", "match_value"), rule)),
                }

    def exported_line(self):
        invalid_dates = [None, "soon", "2024-02-30", "2024-6-1", "4e4", "99999999"]
        return self.return_line() | {
            "order_no": self.choice([*ORDER_IDS[:3], None]),
            "order_date": self.choice(
                [45460, "45460.25", "2024-06-17"] * 9 + invalid_dates
            ),
            "ship_date": self.choice([45461, 45462.5] * 9 + invalid_dates),
            "best_before": self.choice([None, "2025-01-01", int(serial("2025-01-01"))]),
            "qty": self.choice([1, 1, 2, "3.0", -1, "n/a", "2.5", " 3", None]),
            "status": self.choice(STATUSES),
        }

    def export(self, layout):
        columns = self.sample([*layout, "Note"], len(layout) + (self.random() < 0.85))
        rows = files.build_sheet_rows(
            layout,
            self.with_repeats(self.exported_line, self.choice([0, 5, 40, 80])),
            columns,
        )
        return [
            row if index == 0 else row[: self.choice([99] * 20 + [0, 4])]
            for index, row in enumerate(rows)
        ]

    def workbook(self, index):
        kind = [*LAYOUTS, "other"][index % 5]
        properties = f'<workbookPr date1904="{self.choice(["0"] * 9 + ["true"])}"/>'
        content = files.xlsx(
            self.export(LAYOUTS.get(kind, ORDER_CSV_LAYOUT)), properties=properties
        )
        row = files.workbook(
            f"book{index}", kind, content=content[: self.choice([None] * 9 + [200])]
        )
        return (
            row if self.random() < 0.9 else row | {"file_path": f"in/book{index}.xlsx"}
        )

    def report(self, index):
        dialect = {
            "quoting": self.choice([0, 1]),
            "lineterminator": self.choice(["\n", "\r\n"]),
        }
        body = self.choice([b"", b"\xef\xbb\xbf"]) + files.to_csv_bytes(
            self.export(ORDER_CSV_LAYOUT), **dialect
        )
        row = files.report(
            f"R{index}",
            fetched_at=self.moment(SAMPLE_DATES[:2]),
            status=self.choice([200] * 12 + [500, None]),
        )
        return row | {"body": self.choice([body] * 8 + [body.rstrip(), b"", None])}

    def response(self, index, key, payload, **fields):
        if self.random() < 0.15:
            payload = self.choice(
                [
                    *MALFORMED_JSON_BODIES,
                    json.dumps(payload)[:-2],
                    json.dumps([payload])[1:],
                ]
            )
        return files.response(
            index, key, payload, self.choice([200] * 15 + [503, None]), **fields
        )

    def sparse(self, **fields):
        return {
            name: self.maybe(value, 0.95)
            for name, value in fields.items()
            if self.random() < 0.95
        }

    def listing(self, run_id):
        for page_no in range(self.choice([1, 3, 5])):
            page_size = self.choice([30, 30, 30, 30, 31, 29, 2, 0])
            orders = [
                self.sparse(WebshopOrderId=self.choice([*ORDER_IDS, "Z"]))
                for _ in range(page_size)
            ]
            since = date(2024, 4 - run_id % 2, 1)
            until = date(2024, 4, self.choice([1, 1, 1, 2]))
            if self.random() < 0.92:
                yield self.response(
                    0,
                    "",
                    orders,
                    run_id=run_id,
                    page=page_no,
                    created_since=since,
                    created_until=until,
                )

    def order_doc(self):
        address = self.sparse(
            FirstName="Zoë",
            EmailAddress=self.choice(
                [
                    "a@mail.example",
                    " A@Mail.example",
                    "b@mail.example",
                    " ",
                    "c@mail.example",
                ]
            ),
            PostalCode=self.choice(["1234 AB", "1234ab", "9999 ZZ", ""]),
            HouseNumber=self.choice("123"),
            HouseNumberAddition=self.choice(["", "a"]),
            CountryCode=self.choice(["NL", "nl", "BE"]),
        )
        return self.sparse(
            WebshopOrderId=self.choice(ORDER_IDS).lower(),
            Received=self.choice(
                [
                    "2024-04-01T00:00:00",
                    "2024-04-30T23:59:59.9",
                    "2024-05-01T00:00:00",
                    "soon",
                ]
            ),
            Shipped="2024-05-02T08:00:00",
            ConsumerDetails=self.sparse(DeliveryAddress=address),
        )

    def batches(self):
        def make_batch_line():
            content = self.sparse(
                Title=self.choice(BATCHES), BestBefore="2025-01-01T00:00:00"
            )
            return self.sparse(
                Sku=self.choice(SKUS),
                Quantity=self.choice([-1, -2, 3]),
                BatchContent=content,
            )

        return self.sparse(
            BatchLines=[make_batch_line() for _ in range(self.choice([0, 1, 5, 9]))],
            Extra=1,
        )

    def poll(self, index):
        if index % 2:
            timestamps = [
                "2024-06-01T10:00:00",
                "2024-06-01T10:00:00.001",
                "2024-06-02T00:00:00",
                "never",
            ]
            reports = [
                self.sparse(
                    Id=f"R{self.randrange(16)}", Created=self.choice(timestamps)
                )
                for _ in range(3)
            ]
            return self.response(
                index, self.choice(timestamps), reports, endpoint="reports"
            )
        cursor = self.randrange(25)
        records = [
            self.sparse(
                Id=self.choice([cursor + self.randrange(-1, 4)] * 9 + ["7", 2.5]),
                Sku=self.choice(SKUS[:5]),
                Quantity=self.randrange(4),
                Batch=self.choice(BATCHES),
                Created="2024-06-01T10:00:00",
                Extra=[1, {"a": None}],
            )
            for _ in range(self.randrange(5))
        ]
        return self.response(
            index,
            self.choice([f"{cursor:02d}"] * 9 + ["x", "9" * 20]),
            records,
            endpoint="inbounds",
        )
