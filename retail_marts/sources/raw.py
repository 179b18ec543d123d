"""Reading the five raw tables with their declared schemas.

A raw table named ``raw_x`` lives at ``<location>/raw_x.parquet``, a single
Parquet file or a folder of them. The declared schema is applied, never
inferred; a stored column of another type (or a missing one) fails the read
instead of being silently widened or filled with nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from retail_marts.schemas import RAW_SCHEMAS, RAW_TABLES


class RawSchemaError(ValueError):
    """The stored table does not have the declared column types."""


def raw_table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def check_stored_schema(spark: SparkSession, path: str, name: str) -> None:
    """Compare the types stored in every file's Parquet footer with the declared schema.

    Spark reads the footers in a distributed job and refuses to merge different types.
    """
    try:
        schema = spark.read.option("mergeSchema", "true").parquet(path).schema
    except Exception as error:
        if "MERGE" not in str(error).upper():
            raise
        raise RawSchemaError(f"{name} at {path}: its files store a column with different types") from error
    check_types(schema, name, path)


def check_types(schema: StructType, name: str, where: str) -> None:
    """Raise unless ``schema`` has every declared column of ``name`` with its declared type."""
    stored = {f.name: f.dataType for f in schema.fields}
    problems = []
    for field in RAW_SCHEMAS[name].fields:
        if field.name not in stored:
            problems.append(f"{field.name} is missing")
        elif stored[field.name] != field.dataType:
            problems.append(
                f"{field.name} is stored as {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}")
    if problems:
        raise RawSchemaError(f"{name} at {where}: " + "; ".join(problems))


def scan_raw(spark: SparkSession, location: str, name: str, verify: bool = True) -> DataFrame:
    """Read one raw table with its declared schema; every row as stored, nothing filtered."""
    if name not in RAW_SCHEMAS:
        raise KeyError(f"unknown raw table {name!r}; expected one of {', '.join(RAW_TABLES)}")
    path = raw_table_path(location, name)
    if verify:
        check_stored_schema(spark, path, name)
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(path)


def scan_raw_table(spark: SparkSession, table: str, name: str) -> DataFrame:
    """Read one raw table already registered in the catalog (``table``, e.g. ``main.raw_orders``).

    The catalog's column types must match the declared schema of ``name``;
    the declared columns are returned in their declared order.
    """
    df = spark.table(table)
    check_types(df.schema, name, table)
    return df.select(*[df[f.name] for f in RAW_SCHEMAS[name].fields])


class RawTables:
    """The five raw relations every model starts from.

    Built from DataFrames, or with ``read`` from a location, in which case
    each table is scanned (and its stored schema checked) on first use only.
    """

    NAMES = {"orders": "raw_orders", "customers": "raw_customers",
             "order_items": "raw_order_items", "payments": "raw_payments",
             "products": "raw_products"}

    def __init__(self, orders: DataFrame | None = None, customers: DataFrame | None = None,
                 order_items: DataFrame | None = None, payments: DataFrame | None = None,
                 products: DataFrame | None = None,
                 spark: SparkSession | None = None, location: str | None = None):
        self._frames = {"orders": orders, "customers": customers, "order_items": order_items,
                        "payments": payments, "products": products}
        self._spark = spark
        self._location = location

    @classmethod
    def read(cls, spark: SparkSession, location: str) -> "RawTables":
        return cls(spark=spark, location=location)

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str | None = None) -> "RawTables":
        """The raw tables registered in the catalog under their own names."""
        def table(name: str) -> DataFrame:
            return scan_raw_table(spark, f"{database}.{name}" if database else name, name)
        return cls(*(table(n) for n in RawTables.NAMES.values()), spark=spark)

    @classmethod
    def empty(cls, spark: SparkSession) -> "RawTables":
        """The raw tables without any rows."""
        return cls(*(spark.createDataFrame([], RAW_SCHEMAS[n]) for n in RawTables.NAMES.values()), spark=spark)

    def _get(self, key: str) -> DataFrame:
        if self._frames[key] is None:
            if self._location is None:
                raise ValueError(f"no {self.NAMES[key]} given")
            self._frames[key] = scan_raw(self._spark, self._location, self.NAMES[key])
        return self._frames[key]

    @property
    def spark(self) -> SparkSession:
        if self._spark is not None:
            return self._spark
        return next(df for df in self._frames.values() if df is not None).sparkSession

    @property
    def orders(self) -> DataFrame:
        return self._get("orders")

    @property
    def customers(self) -> DataFrame:
        return self._get("customers")

    @property
    def order_items(self) -> DataFrame:
        return self._get("order_items")

    @property
    def payments(self) -> DataFrame:
        return self._get("payments")

    @property
    def products(self) -> DataFrame:
        return self._get("products")
