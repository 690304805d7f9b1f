"""Streaming sources: delivered order files and landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tillroll.sources.json_files import ORDERS_JSON_SCHEMA

# Raw order-feed columns in delivered order.
ORDER_FEED_COLUMNS = (
    "Row_ID", "Order_ID", "Order_Date", "Ship_Date", "Ship_Mode", "Customer_ID", "Product_ID",
    "Quantity", "Price", "Discount", "Profit", "source_file",
)


# Tasks that list a batch's files.  By default Spark starts one for every single file.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def order_file_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
                      *, raw_order: bool = False) -> DataFrame:
    """New multi-line JSON order files under ``folder``.

    Columns come in the delivered documents' layout (names sorted), or in
    the raw order feed's order with ``raw_order``.  A declared schema is
    required for streaming; sub-folders are searched.  Unless the session says
    otherwise, 64 tasks list the files of a batch, however many these are.
    """
    if spark.conf.get(LISTING_TASKS, None) in (None, "10000"):
        spark.conf.set(LISTING_TASKS, "64")
    reader = (
        spark.readStream.schema(ORDERS_JSON_SCHEMA)
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .option("recursiveFileLookup", "true")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    files = reader.json(folder)
    return files.select(*ORDER_FEED_COLUMNS) if raw_order else files


def table_stream(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows appended to a file-sink table folder, read through its commit log."""
    return spark.readStream.schema(schema).parquet(path)
