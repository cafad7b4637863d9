"""Declared schemas of the shop's tables and the rules they must follow.

A ``TableSpec`` lists columns with their Spark types, which of them are
required, text limits, declared defaults, the key column, unique columns,
references to parent tables and value rules.  Spark tables do not enforce
such constraints on write, so the quality and batch jobs check them as
set-based DataFrame jobs instead.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import Column as SparkColumn
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SIMPLE_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "double": T.DoubleType(),
    "date": T.DateType(),
    "boolean": T.BooleanType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


def spark_type(name: str) -> T.DataType:
    """The Spark type for a short SQL type name such as ``decimal(10,2)``."""
    if name.startswith("decimal("):
        precision, scale = name[len("decimal("):-1].split(",")
        return T.DecimalType(int(precision), int(scale))
    return _SIMPLE_TYPES[name]


# Order statuses the schema allows, compared exactly.
ORDER_STATUSES = ("Pending", "Shipped", "Delivered", "Cancelled")


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    type: str
    required: bool = True
    max_length: int | None = None
    default: object = None
    checked: bool = True  # False: excluded from the not-null rule

    @property
    def spark_type(self) -> T.DataType:
        return spark_type(self.type)


@dataclass(frozen=True)
class ValueRule:
    """A rule on one column; it fails only where the value is present and ``passes`` is false."""

    name: str
    column: str
    passes: Callable[[SparkColumn], SparkColumn]
    sql: str  # the same condition in SQL, with ``{c}`` standing for the column


@dataclass(frozen=True)
class Reference:
    """``column`` must match ``parent_column`` of ``parent`` unless it is null."""

    name: str
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[ColumnSpec, ...]
    key: str
    unique: tuple[str, ...] = ()
    references: tuple[Reference, ...] = ()
    rules: tuple[ValueRule, ...] = field(default_factory=tuple)

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.spark_type, True) for c in self.columns])

    def column(self, name: str) -> ColumnSpec:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)

    @property
    def required(self) -> list[str]:
        return [c.name for c in self.columns if c.required and c.checked]

    @property
    def text_limits(self) -> list[tuple[str, int]]:
        return [(c.name, c.max_length) for c in self.columns if c.max_length is not None]

    @property
    def defaults(self) -> dict[str, object]:
        return {c.name: c.default for c in self.columns if c.default is not None}


def _positive(c: SparkColumn) -> SparkColumn:
    return c > 0


def _non_negative(c: SparkColumn) -> SparkColumn:
    return c >= 0


def _percent(c: SparkColumn) -> SparkColumn:
    return c.between(F.lit(Decimal("0")), F.lit(Decimal("100")))


def _status(c: SparkColumn) -> SparkColumn:
    return c.isin(*ORDER_STATUSES)


CUSTOMERS = TableSpec(
    name="customers",
    columns=(
        ColumnSpec("customer_id", "bigint"),
        ColumnSpec("first_name", "string", max_length=50),
        ColumnSpec("last_name", "string", max_length=50),
        ColumnSpec("email", "string", max_length=100),
        ColumnSpec("city", "string", max_length=50),
        ColumnSpec("state", "string", max_length=50),
        ColumnSpec("join_date", "date"),
        ColumnSpec("is_premium", "boolean", required=False, default=False),
    ),
    key="customer_id",
    unique=("email",),
)

PRODUCTS = TableSpec(
    name="products",
    columns=(
        ColumnSpec("product_id", "bigint"),
        ColumnSpec("product_name", "string", max_length=100),
        ColumnSpec("category", "string", max_length=50),
        ColumnSpec("brand", "string", max_length=50),
        ColumnSpec("unit_price", "decimal(10,2)"),
        ColumnSpec("stock_qty", "int", default=0),
    ),
    key="product_id",
    rules=(
        ValueRule("positive_price", "unit_price", _positive, "{c} > 0"),
        ValueRule("stock", "stock_qty", _non_negative, "{c} >= 0"),
    ),
)

SHOP_ORDERS = TableSpec(
    name="shop_orders",
    columns=(
        ColumnSpec("order_id", "bigint"),
        ColumnSpec("customer_id", "bigint"),
        ColumnSpec("order_date", "date"),
        ColumnSpec("status", "string", max_length=20, default="Pending"),
        ColumnSpec("total_amount", "decimal(12,2)"),
        ColumnSpec("ingested_at", "timestamp_ntz", required=False, checked=False),
    ),
    key="order_id",
    references=(Reference("customer_ref", "customer_id", "customers", "customer_id"),),
    rules=(
        ValueRule("total", "total_amount", _non_negative, "{c} >= 0"),
        ValueRule("status", "status", _status, "{c} IN ('Pending', 'Shipped', 'Delivered', 'Cancelled')"),
    ),
)

ORDER_ITEMS = TableSpec(
    name="order_items",
    columns=(
        ColumnSpec("item_id", "bigint"),
        ColumnSpec("order_id", "bigint"),
        ColumnSpec("product_id", "bigint"),
        ColumnSpec("quantity", "int"),
        ColumnSpec("unit_price", "decimal(10,2)"),
        ColumnSpec("discount_pct", "decimal(5,2)", required=False, default=Decimal("0.00")),
    ),
    key="item_id",
    references=(
        Reference("order_ref", "order_id", "shop_orders", "order_id"),
        Reference("product_ref", "product_id", "products", "product_id"),
    ),
    rules=(
        ValueRule("quantity", "quantity", _positive, "{c} > 0"),
        ValueRule("positive_price", "unit_price", _positive, "{c} > 0"),
        ValueRule("discount", "discount_pct", _percent, "{c} BETWEEN 0 AND 100"),
    ),
)

# Feed of order lines waiting to be placed: a batch id, then the order-line columns.
INCOMING_ORDER_ITEMS = TableSpec(
    name="incoming_order_items",
    columns=(ColumnSpec("batch_id", "bigint"),) + ORDER_ITEMS.columns,
    key="item_id",
)

SALES_TABLES: tuple[TableSpec, ...] = (CUSTOMERS, PRODUCTS, SHOP_ORDERS, ORDER_ITEMS)
SPECS: dict[str, TableSpec] = {t.name: t for t in SALES_TABLES}

# The scraped marketplace catalog; every column may be missing.
CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("initial_price", T.DoubleType()),
        T.StructField("discount", T.DoubleType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("what_customers_said", T.StringType()),
        T.StructField("seller_name", T.StringType()),
        T.StructField("videos", T.StringType()),
        T.StructField("seller_information", T.StringType()),
    ]
)
CATALOG_COLUMNS = [f.name for f in CATALOG_SCHEMA.fields]
# Text columns the cleaning job fills, and the text it fills them with.
CATALOG_TEXT_FILL_COLUMNS = ["what_customers_said", "seller_name", "videos", "seller_information"]
NOT_AVAILABLE = "Not Available"
