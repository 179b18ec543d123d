"""The model lineage as one object: raw tables in, every relation out.

Relations are built lazily and at most once per ``Models`` object, so a job
that needs several of them composes one plan per output without rebuilding
the Python side. ``stage`` writes the wide sales table (and optionally the
delivery table) once, into the checkpoint folder or wherever the caller says,
and serves the downstream relations from the written copies: a build then runs
the four big joins once instead of once per mart and per data test.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from retail_marts.operators import cleaning, marts, rfm, sales
from retail_marts.session import checkpoint_dir, remove_folder
from retail_marts.sources.raw import RawTables

VIEW_NAMES = ("stg_orders", "stg_customers", "stg_order_items", "stg_payments", "stg_products",
              "int_sales", "int_customers_orders", "int_delivery")


class Models:
    """All cleaning, joined and mart relations over one set of raw tables."""

    def __init__(self, raw: RawTables, as_of: dt.date | str | None = None):
        self.raw = raw
        self.as_of = as_of
        self._staged: dict[str, DataFrame] = {}
        self._stage_root: str | None = None

    @classmethod
    def read(cls, spark: SparkSession, location: str,
             as_of: dt.date | str | None = None) -> "Models":
        return cls(RawTables.read(spark, location), as_of)

    @property
    def spark(self) -> SparkSession:
        return self.raw.spark

    # cleaning
    @cached_property
    def stg_orders(self) -> DataFrame:
        return cleaning.stg_orders(self.raw.orders)

    @cached_property
    def stg_customers(self) -> DataFrame:
        return cleaning.stg_customers(self.raw.customers)

    @cached_property
    def stg_order_items(self) -> DataFrame:
        return cleaning.stg_order_items(self.raw.order_items)

    @cached_property
    def stg_payments(self) -> DataFrame:
        return cleaning.stg_payments(self.raw.payments)

    @cached_property
    def stg_products(self) -> DataFrame:
        return cleaning.stg_products(self.raw.products)

    # joined
    @property
    def int_sales(self) -> DataFrame:
        if "int_sales" in self._staged:
            return self._staged["int_sales"]
        return self._int_sales

    @cached_property
    def _int_sales(self) -> DataFrame:
        return sales.int_sales(self.stg_orders, self.stg_order_items, self.stg_payments,
                               self.stg_customers, self.stg_products)

    @property
    def int_delivery(self) -> DataFrame:
        if "int_delivery" in self._staged:
            return self._staged["int_delivery"]
        return self._int_delivery

    @cached_property
    def _int_delivery(self) -> DataFrame:
        return sales.int_delivery(self.stg_orders, self.stg_customers)

    @property
    def int_customers_orders(self) -> DataFrame:
        return sales.int_customers_orders(self.int_sales)

    # marts
    @property
    def mart_general(self) -> DataFrame:
        return marts.mart_general(self.int_sales)

    @property
    def mart_ca(self) -> DataFrame:
        return marts.mart_ca(self.int_sales)

    @property
    def mart_10category_winners(self) -> DataFrame:
        return marts.mart_10category_winners(self.int_sales)

    @property
    def mart_topcity(self) -> DataFrame:
        return marts.mart_topcity(self.int_customers_orders)

    @property
    def mart_avgbasket(self) -> DataFrame:
        return marts.mart_avgbasket(self.int_customers_orders)

    @property
    def mart_customer_metrics(self) -> DataFrame:
        return marts.mart_customer_metrics(self.int_customers_orders)

    @property
    def mart_delivery_delay(self) -> DataFrame:
        return marts.mart_delivery_delay(self.int_delivery)

    @property
    def rfm_metrics(self) -> DataFrame:
        return rfm.rfm_metrics(self.int_customers_orders, self.as_of)

    @cached_property
    def rfm_scores(self) -> DataFrame:
        return rfm.rfm_scores(self.rfm_metrics)

    @property
    def mart_customer_rfm(self) -> DataFrame:
        return rfm.mart_customer_rfm(self.rfm_scores)

    def relation(self, name: str) -> DataFrame:
        """A relation by its published name."""
        return getattr(self, name)

    def marts(self) -> dict[str, DataFrame]:
        return {name: self.relation(name) for name in marts.MART_NAMES}

    def use(self, name: str, df: DataFrame) -> "Models":
        """Serve ``int_sales`` or ``int_delivery`` (and all that derives from it) from ``df``."""
        if name not in ("int_sales", "int_delivery"):
            raise KeyError(f"{name} cannot be replaced")
        self._staged[name] = df
        self.__dict__.pop("rfm_scores", None)
        return self

    def stage(self, location: str | None = None,
              names: tuple[str, ...] = ("int_sales",)) -> "Models":
        """Write the named joined tables once and read downstream relations from them.

        By default only the wide sales table is staged: seven relations derive
        from it, while the delivery table is a single cheap join. Without
        ``location`` the copies go to a new folder in the checkpoint folder,
        which ``release`` removes once the caller no longer reads them.
        """
        if location is None:
            location = f"{checkpoint_dir(self.spark).rstrip('/')}/models-{uuid.uuid4().hex}"
            self._stage_root = location
        sources = {"int_sales": self._int_sales, "int_delivery": self._int_delivery}
        for name in names:
            df = sources[name]
            if name not in self._staged:
                path = f"{location}/{name}"
                df.write.mode("overwrite").parquet(path)
                self.use(name, self.spark.read.parquet(path))
        return self

    def release(self) -> None:
        """Remove the staged copies this object wrote, and stop serving relations from them."""
        if self._stage_root is not None:
            remove_folder(self.spark, self._stage_root)
            self._stage_root = None
            self._staged.clear()
            self.__dict__.pop("rfm_scores", None)

    def views(self) -> dict[str, DataFrame]:
        """The cleaning and joined relations, by their published names."""
        return {name: self.relation(name) for name in VIEW_NAMES}
