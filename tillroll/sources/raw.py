"""Raw inputs as Parquet tables: one ``<name>.parquet`` per table in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The three raw inputs of the mart.
RAW_TABLES = ("order_feed", "customer_sheet", "product_catalog")


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan ``<folder>/<name>.parquet``; filters and projections reach the scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
