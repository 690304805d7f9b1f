"""Streaming jobs over small delivered files: restarts, state and merges."""

import json

import pytest
from tillroll.streaming.sources import LISTING_TASKS, order_file_stream


def order(row_id, source, price=10.0, qty="1", profit=1.25, order_id="O1", customer="C1",
          product="P1", date="2023-01-05"):
    return {"Row_ID": row_id, "Order_ID": order_id, "Order_Date": date, "Ship_Date": "2023-01-07",
            "Ship_Mode": "First Class", "Customer_ID": customer, "Product_ID": product, "Quantity": qty,
            "Price": price, "Discount": 0.0, "Profit": profit, "source_file": source}


def deliver(folder, rows):
    by_file = {}
    for r in rows:
        by_file.setdefault(r["source_file"], []).append(r)
    for name, items in by_file.items():
        path = folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        doc = [{k: v for k, v in r.items() if v is not None} for r in items]
        path.write_text(json.dumps(doc, indent=1))


def test_few_tasks_list_delivered_files(spark, tmp_path):
    before = spark.conf.get(LISTING_TASKS, None)
    try:
        spark.conf.unset(LISTING_TASKS)
        order_file_stream(spark, str(tmp_path))
        assert spark.conf.get(LISTING_TASKS) == "64"
        spark.conf.set(LISTING_TASKS, "9")
        order_file_stream(spark, str(tmp_path))
        assert spark.conf.get(LISTING_TASKS) == "9"
    finally:
        spark.conf.set(LISTING_TASKS, before) if before else spark.conf.unset(LISTING_TASKS)
