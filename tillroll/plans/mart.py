"""The mart's inputs and layers, built lazily from a folder of raw tables.

:class:`Mart` reads the three raw tables once per job and exposes each layer
(conformed entities, order details, profit summary) as a lazily built
DataFrame.  A layer is planned the first time it is used; its key gates run
at that moment, before any result is computed or written.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.joins import hot_keys_of

from tillroll.plans import conform, gold, star
from tillroll.sources.raw import read_raw


class Mart:
    """Layers of the retail mart over the raw tables in ``data_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str, *, check_keys: bool = True):
        self.spark = spark
        self.data_dir = data_dir
        self.check_keys = check_keys

    @functools.cached_property
    def raw_orders(self) -> DataFrame:
        return read_raw(self.spark, self.data_dir, "order_feed")

    @functools.cached_property
    def raw_customers(self) -> DataFrame:
        return read_raw(self.spark, self.data_dir, "customer_sheet")

    @functools.cached_property
    def raw_products(self) -> DataFrame:
        return read_raw(self.spark, self.data_dir, "product_catalog")

    @functools.cached_property
    def orders(self) -> DataFrame:
        return conform.conform_orders(self.raw_orders, check_keys=self.check_keys)

    @functools.cached_property
    def customers(self) -> DataFrame:
        return conform.conform_customers(self.raw_customers, check_keys=self.check_keys)

    @functools.cached_property
    def products(self) -> DataFrame:
        return conform.conform_products(self.raw_products, check_keys=self.check_keys)

    def conformed(self, *entities: str) -> list[DataFrame]:
        """Conformed ``entities`` ('orders', 'customers', 'products'), keys checked in one job.

        Entities already conformed are reused; the rest are checked together,
        so a job over several entities pays for one gate job, not one each.
        """
        specs = {"orders": (conform.ORDERS, "raw_orders"),
                 "customers": (conform.CUSTOMERS, "raw_customers"),
                 "products": (conform.PRODUCTS, "raw_products")}
        missing = [e for e in entities if e not in self.__dict__]
        if missing:
            done = conform.conform_all(
                [(getattr(self, specs[e][1]), specs[e][0]) for e in missing],
                check_keys=self.check_keys,
            )
            self.__dict__.update(dict(zip(missing, done)))
        return [self.__dict__[e] for e in entities]

    def conform_everything(self) -> None:
        """Conform all three entities with one combined key-check job."""
        self.conformed("orders", "customers", "products")

    @functools.cached_property
    def _hot(self) -> dict:
        return hot_keys_of(self.raw_orders, ["Customer_ID", "Product_ID"])

    def hot(self, raw_column: str) -> dict:
        """Keys carrying a large share of the raw order lines.

        Hot customers and hot products come from one aggregation over the
        two raw key columns, computed the first time either is needed.
        """
        return self._hot[raw_column]

    def _details(self, fanout: bool, with_customers: bool = True) -> DataFrame:
        self.conform_everything()
        return star.order_details(
            self.orders, self.customers if with_customers else None, self.products, fanout=fanout,
            hot_customers=lambda: self.hot("Customer_ID"),
            hot_products=lambda: self.hot("Product_ID"),
        )

    @functools.cached_property
    def details(self) -> DataFrame:
        return self._details(fanout=True)

    @functools.cached_property
    def details_no_fanout(self) -> DataFrame:
        return self._details(fanout=False)

    @functools.cached_property
    def product_details(self) -> DataFrame:
        """Order details without customer_name and country, and without the customer join."""
        return self._details(fanout=True, with_customers=False)

    @functools.cached_property
    def product_groups(self) -> DataFrame:
        """Lines and profit per year and product group; customer keys are checked all the same."""
        self.conform_everything()
        return gold.product_group_profit(self.orders, self.products)

    @functools.cached_property
    def summary(self) -> DataFrame:
        return gold.profit_summary(self.details, profit_in_cents=True)

    @functools.cached_property
    def by_year_category(self) -> DataFrame:
        return gold.profit_by_year_category(self.product_groups, ordered=False)

    @functools.cached_property
    def by_customer_year(self) -> DataFrame:
        return gold.profit_by_customer_year(self.summary, ordered=False)
