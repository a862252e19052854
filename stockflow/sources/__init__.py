"""Readers for landing tables, workbooks, CSV reports and stored JSON responses."""
