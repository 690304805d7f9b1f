"""Row and column rules applied to the raw tables as they are delivered.

These are the building blocks of conforming, exposed on their own so that a
team can inspect what each rule does to the raw data: name normalization,
renames, lenient casts, defaults, required values, bounds, de-duplication,
key and schema checks, and text and date clean-up.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.money import round_money
from tillroll.functions.names import normalize_name
from tillroll.functions.parse import iso_date, whole_number
from tillroll.functions.text import lower_text, title_case, trim_spaces
from tillroll.operators.quality import KeyCheckError, key_profile
from tillroll.operators.schema import schema_mismatch


def name_map(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Each column of each table with its position and normalized name.

    Built from the tables' schemas alone; no data is scanned.
    """
    rows = [
        (table, pos, name, normalize_name(name))
        for table, df in tables.items()
        for pos, name in enumerate(df.columns, start=1)
    ]
    schema = "table_name string, position int, source_name string, normalized_name string"
    return spark.createDataFrame(rows, schema)


def key_report(tables: dict[str, tuple[DataFrame, tuple[str, ...]]], *, gate: bool = False) -> DataFrame:
    """One key profile row per table; with ``gate`` a failing key raises.

    Each profile is one aggregation over the key columns only (Parquet scans
    read nothing else).  The gate names the table and key that fail.
    """
    profiles = [key_profile(df, keys, name) for name, (df, keys) in tables.items()]
    report = reduce(DataFrame.unionByName, profiles)
    if gate:
        failing = report.where(~F.col("passed")).select("table_name", "key_columns").collect()
        if failing:
            names = ", ".join(f"{r['table_name']} on {list(r['key_columns'])}" for r in failing)
            raise KeyCheckError(f"key check failed: {names}")
    return report


def schema_report(spark: SparkSession, tables: dict[str, tuple[DataFrame, T.StructType]]) -> DataFrame:
    """First mismatch of each table's schema with its contract (no scan)."""
    rows = []
    for name, (df, contract) in tables.items():
        found = schema_mismatch(df.schema, contract)
        rows.append((name, found is None, found.problem if found else None,
                     found.position if found else None))
    return spark.createDataFrame(rows, "table_name string, passed boolean, problem string, position int")


def trim_contact_text(customers: DataFrame) -> DataFrame:
    """Trim U+0020 spaces from Customer_Name, email and address."""
    return customers.withColumns({c: trim_spaces(c) for c in ("Customer_Name", "email", "address")})


def lower_email(customers: DataFrame) -> DataFrame:
    return customers.withColumn("email", lower_text("email"))


def title_case_names(customers: DataFrame) -> DataFrame:
    return customers.withColumn("Customer_Name", title_case("Customer_Name"))


def parse_order_dates(lines: DataFrame) -> DataFrame:
    return lines.withColumns({"Order_Date": iso_date("Order_Date"), "Ship_Date": iso_date("Ship_Date")})


def order_year(lines: DataFrame) -> DataFrame:
    return lines.select("Row_ID", "Order_Date", F.year(iso_date("Order_Date")).alias("year"))


def rounded_profit(lines: DataFrame) -> DataFrame:
    return lines.select("Row_ID", round_money("Profit", 2).alias("Profit"))


def net_amount(lines: DataFrame) -> DataFrame:
    """Row_ID and price * quantity * (1 - discount), unrounded, null if a factor is."""
    amount = F.col("Price") * whole_number("Quantity") * (F.lit(1) - F.col("Discount"))
    return lines.select("Row_ID", amount.cast("double").alias("total_amount"))
