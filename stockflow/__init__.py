"""Batch-level inventory analytics on Spark: receipts, shipments, returns and stock on hand."""

__version__ = "0.1.0"
