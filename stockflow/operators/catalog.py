"""Product catalog lookups.

The joins use no broadcast hint: Spark broadcasts the catalog automatically while it is small enough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from stockflow.functions.text import coalesce_empty


def _join_catalog(lines: DataFrame, products: DataFrame, how: str) -> DataFrame:
    return lines.join(products.select("sku", "product_name"), "sku", how)


def with_product_name(
    lines: DataFrame, products: DataFrame, output_col: str = "product_name"
) -> DataFrame:
    """Add the product name for each line's SKU, or ``''`` if the SKU is not in the catalog."""
    return _join_catalog(lines, products, "left").select(
        *lines.columns, coalesce_empty("product_name").alias(output_col)
    )


def filter_listed_skus(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Keep the lines whose SKU is in the catalog and add their ``product_name``."""
    return _join_catalog(lines, products, "inner").select(
        *lines.columns, "product_name"
    )


def with_product(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Add the ``product`` key used for stock counts: the catalog name, falling back to the SKU."""
    product = coalesce("product_name", "sku").alias("product")
    return _join_catalog(lines, products, "left").select(*lines.columns, product)
