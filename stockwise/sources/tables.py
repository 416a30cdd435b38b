"""Loading the four ERP exports as Spark tables.

Each export arrives as one Parquet table of text fields plus a ``src_order``
column that fixes file order. Loaders select only the columns the jobs use,
so Parquet column pruning reaches the scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Table names and the columns the engine reads from each.
SALES_COLUMNS = (
    "src_order", "invoice_no", "customer_code", "product_code", "product_name", "brand",
    "qty", "invoice_date", "unit_price", "amount", "loaded_at",
)
STOCK_COLUMNS = ("src_order", "product_code", "product_name", "brand", "warehouse", "on_hand", "inactive")
ORDER_COLUMNS = (
    "src_order", "po_number", "product_code", "product_name", "status", "in_transit",
    "ordered_qty", "issued_date",
)
LOT_COLUMNS = (
    "src_order", "product_code", "product_name", "brand", "lot_code", "expiry", "lot_qty",
    "warehouse", "last_purchase_date",
)
DELIVERY_COLUMNS = (
    "src_order", "po_number", "product_code", "supplier_code", "expected_date", "received_date", "delivery_qty",
)
TABLES = {
    "invoice_lines": SALES_COLUMNS,
    "stock_levels": STOCK_COLUMNS,
    "po_lines": ORDER_COLUMNS,
    "stock_lots": LOT_COLUMNS,
    "po_deliveries": DELIVERY_COLUMNS,
}
# Tables without which a result would be wrong rather than empty.
REQUIRED = ("invoice_lines", "stock_levels")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One export table from ``folder``, every column as stored."""
    return spark.read.parquet(table_path(folder, name))


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One export table. If ``folder`` lacks it, orders, lots and deliveries are empty; sales and stock are an error."""
    try:
        return read_table(spark, folder, name)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        if name in REQUIRED:
            raise FileNotFoundError(f"{name} is missing: there is no {table_path(folder, name)}") from e
        types = {"src_order": "long", "loaded_at": "timestamp"}
        return spark.createDataFrame([], ", ".join(f"{c} {types.get(c, 'string')}" for c in TABLES[name]))


class Sources:
    """The exports in one folder, each read when a job first asks for it."""

    def __init__(self, spark: SparkSession, folder: str):
        self._read = lambda name: read_source(spark, folder, name)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Sources":
        return cls(spark, folder)

    @cached_property
    def sales(self) -> DataFrame:
        return self._read("invoice_lines")

    @cached_property
    def stock(self) -> DataFrame:
        return self._read("stock_levels")

    @cached_property
    def orders(self) -> DataFrame:
        return self._read("po_lines")

    @cached_property
    def lots(self) -> DataFrame:
        return self._read("stock_lots")

    @cached_property
    def deliveries(self) -> DataFrame:
        return self._read("po_deliveries")
