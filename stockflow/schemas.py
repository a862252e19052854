"""Schemas and key columns of the landed tables."""

_DOCUMENT_RESPONSE_SCHEMA = "response_id bigint, request_key string, fetched_at timestamp_ntz, status int, body string"

TABLE_SCHEMAS = {
    "products": "sku string, product_name string",
    "report_routes": "report string, tab_order int, tab string, match_on string, match_value string",
    "order_lines": (
        "order_no string, order_serial double, ship_serial double, sku string, description string, "
        "qty bigint, batch string, best_before_serial double, status string, remark string, "
        "loaded_at timestamp_ntz"
    ),
    "inbound_lines": (
        "sku string, qty bigint, inbound_serial double, batch string, best_before_serial double, "
        "loaded_at timestamp_ntz"
    ),
    "return_lines": (
        "order_id string, return_serial double, sku string, description string, qty bigint, "
        "batch string, sellable string, return_cause string, loaded_at timestamp_ntz"
    ),
    "stock_snapshots": "snapshot_ts timestamp_ntz, product string, batch string, qty bigint",
    "workbooks": "file_path string, kind string, modified_at timestamp_ntz, file_bytes binary",
    "report_files": "report_id string, fetched_at timestamp_ntz, status int, body binary",
    "order_pages": (
        "run_id bigint, page int, created_since date, created_until date, "
        "fetched_at timestamp_ntz, status int, body string"
    ),
    "order_docs": _DOCUMENT_RESPONSE_SCHEMA,
    "order_batches": _DOCUMENT_RESPONSE_SCHEMA,
    "feed_responses": (
        "response_id bigint, endpoint string, request_key string, fetched_at timestamp_ntz, "
        "status int, body string"
    ),
}

# Tables whose rows contain raw file contents or JSON payloads.
ENCODED_TABLES = {
    "workbooks",
    "report_files",
    "order_pages",
    "order_docs",
    "order_batches",
    "feed_responses",
}

ORDER_LINE_COLUMNS = [
    "order_no",
    "order_date",
    "ship_date",
    "sku",
    "description",
    "qty",
    "batch",
    "best_before",
    "status",
]

# Maps each order line date column to the landed column that stores it as an Excel serial date.
ORDER_SERIAL_COLUMNS = {
    "order_date": "order_serial",
    "ship_date": "ship_serial",
    "best_before": "best_before_serial",
}

# Rows with the same line key are separate warehouse picks for a single order line.
LINE_KEY = [name for name in ORDER_LINE_COLUMNS if name != "qty"]

# Upsert key: an incoming report line updates all stored lines that match on these columns.
MERGE_KEY = ["order_no", "sku", "batch", "best_before"]

# Snapshots are keyed by product name, whereas the line tables are keyed by SKU.
STOCK_KEY = ["product", "batch"]
BATCH_KEY = ["sku", "batch"]
