"""Retail sales mart on Apache Spark.

Raw order lines, a customer workbook and a product price list are landed with
audit columns (bronze), typed, checked and joined (silver), and summed into a
profit summary with reports on top (gold).  Every step is a plain
``DataFrame -> DataFrame`` function, so jobs are chains of ``df.transform``
and Spark's optimizer plans the execution.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
