"""The shop's data model: table schemas and the bundle of tables a report reads.

Every table is a plain Spark DataFrame with an explicit schema.  Money is
DECIMAL(12,2) so that distributed sums are exact and independent of how the
data is partitioned; keys are 64-bit integers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)

CUSTOMERS_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("segment", T.StringType()),
        T.StructField("signup_date", T.DateType()),
    ]
)

PRODUCTS_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("price", MONEY),
        T.StructField("cost", MONEY),
    ]
)

ORDERS_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("status", T.StringType()),
    ]
)

ORDER_ITEMS_SCHEMA = T.StructType(
    [
        T.StructField("order_item_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", MONEY),
    ]
)

STATUS_EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

LANDING_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

# Stored table name -> schema.  The orders snapshot is stored as "shop_orders".
SCHEMAS: dict[str, T.StructType] = {
    "customers": CUSTOMERS_SCHEMA,
    "products": PRODUCTS_SCHEMA,
    "shop_orders": ORDERS_SCHEMA,
    "order_items": ORDER_ITEMS_SCHEMA,
    "order_status_events": STATUS_EVENTS_SCHEMA,
    "landing_lines": LANDING_LINES_SCHEMA,
}

# The four warehouse tables, parents before children.
SHOP_TABLES = ("customers", "products", "shop_orders", "order_items")

# The four order statuses the shop knows, exactly as stored.
KNOWN_STATUSES = ("Delivered", "Shipped", "Cancelled", "Returned")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table (one Parquet file or folder named ``<name>.parquet``)."""
    schema = SCHEMAS[name]
    df = spark.read.schema(schema).parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return df.select(*schema.fieldNames())


@dataclass(frozen=True)
class ShopTables:
    """The four shop tables as the reports receive them (raw, possibly dirty)."""

    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    order_items: DataFrame
    # The distinct lines of all orders with their order, where several reports share them.
    joined_lines: DataFrame | None = None

    def as_dict(self) -> dict[str, DataFrame]:
        return {
            "customers": self.customers,
            "products": self.products,
            "shop_orders": self.orders,
            "order_items": self.order_items,
        }


def read_shop_tables(spark: SparkSession, folder: str) -> ShopTables:
    """Read customers, products, shop_orders and order_items from ``folder``."""
    return ShopTables(
        customers=read_table(spark, folder, "customers"),
        products=read_table(spark, folder, "products"),
        orders=read_table(spark, folder, "shop_orders"),
        order_items=read_table(spark, folder, "order_items"),
    )


def shop_tables_from_dict(tables: dict[str, DataFrame]) -> ShopTables:
    return ShopTables(
        customers=tables["customers"],
        products=tables["products"],
        orders=tables["shop_orders"],
        order_items=tables["order_items"],
    )
