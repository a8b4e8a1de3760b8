"""Table specifications of the warehouse and the raw feeds, and table readers.

The warehouse declares fixed types, primary keys, NOT NULL columns and text
widths. Parquet enforces none of these, so the load jobs check them as
DataFrame jobs (see :mod:`tillbook.operators.quality`).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


@dataclass(frozen=True)
class TableSpec:
    """Declared shape of one warehouse table."""

    name: str
    schema: T.StructType
    key: tuple[str, ...]
    not_null: tuple[str, ...]
    widths: dict[str, int] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


_TYPES = {
    "BIGINT": T.LongType(),
    "INT": T.IntegerType(),
    "STRING": T.StringType(),
    "DATE": T.DateType(),
    "DECIMAL(5,2)": T.DecimalType(5, 2),
    "DECIMAL(10,2)": T.DecimalType(10, 2),
    "DECIMAL(12,2)": T.DecimalType(12, 2),
}


def _schema(ddl: str) -> T.StructType:
    """``"name TYPE, ..."`` to a StructType, without needing a session."""
    fields = []
    for part in ddl.replace("(5,2)", "(5;2)").replace("(10,2)", "(10;2)").replace(
        "(12,2)", "(12;2)"
    ).split(","):
        name, typ = part.split()
        fields.append(T.StructField(name, _TYPES[typ.replace(";", ",")], True))
    return T.StructType(fields)


CUSTOMERS = TableSpec(
    "customers",
    _schema(
        "customer_id BIGINT, customer_name STRING, gender STRING, age INT, city STRING, "
        "state STRING, region STRING, signup_date DATE, segment STRING"
    ),
    key=("customer_id",),
    not_null=("customer_id",),
    # Column widths of the warehouse DDL, in characters.
    widths={
        "customer_name": 100,
        "gender": 1,
        "city": 100,
        "state": 100,
        "region": 50,
        "segment": 20,
    },
)

PRODUCTS = TableSpec(
    "products",
    _schema(
        "product_id BIGINT, category STRING, subcategory STRING, product_name STRING, "
        "cost DECIMAL(10,2), price DECIMAL(10,2)"
    ),
    key=("product_id",),
    not_null=("product_id",),
    widths={"category": 100, "subcategory": 100, "product_name": 150},
)

STORES = TableSpec(
    "stores",
    _schema("store_id BIGINT, store_name STRING, city STRING, state STRING, region STRING"),
    key=("store_id",),
    not_null=("store_id",),
    widths={"store_name": 100, "city": 100, "state": 100, "region": 50},
)

TRANSACTIONS = TableSpec(
    "transactions",
    _schema(
        "transaction_id BIGINT, transaction_date DATE, customer_id BIGINT, store_id BIGINT, "
        "product_id BIGINT, quantity INT, discount_pct DECIMAL(5,2), payment_method STRING, "
        "gross_amount DECIMAL(12,2)"
    ),
    key=("transaction_id",),
    not_null=("transaction_id", "transaction_date", "customer_id", "store_id", "product_id"),
    widths={"payment_method": 50},
)

INVENTORY = TableSpec(
    "inventory",
    _schema(
        "product_id BIGINT, date DATE, opening_stock INT, purchased INT, sold INT, "
        "closing_stock INT"
    ),
    key=("product_id", "date"),
    not_null=("product_id", "date"),
)

WAREHOUSE_TABLES: dict[str, TableSpec] = {
    s.name: s for s in (CUSTOMERS, PRODUCTS, STORES, TRANSACTIONS, INVENTORY)
}

# Foreign keys: (child table, child column, parent table).
FOREIGN_KEYS: tuple[tuple[str, str, str], ...] = (
    ("transactions", "customer_id", "customers"),
    ("transactions", "store_id", "stores"),
    ("transactions", "product_id", "products"),
    ("inventory", "product_id", "products"),
)

# The dimension each raw feed updates.
FEED_TARGETS: dict[str, TableSpec] = {
    "customer_feed": CUSTOMERS,
    "product_feed": PRODUCTS,
    "store_feed": STORES,
}

def _text_schema(spec: TableSpec) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in spec.columns])


# Declared schemas of the stored input tables: reading with them skips
# inferring each file's schema on the driver.
INPUT_SCHEMAS: dict[str, T.StructType] = {
    "customers": CUSTOMERS.schema,
    "products": PRODUCTS.schema,
    "stores": STORES.schema,
    "txns": TRANSACTIONS.schema,
    "inventory": INVENTORY.schema,
    **{feed: _text_schema(spec) for feed, spec in FEED_TARGETS.items()},
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``data_dir``."""
    reader = spark.read
    if name in INPUT_SCHEMAS:
        reader = reader.schema(INPUT_SCHEMAS[name])
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


class Tables:
    """Access to the input tables of one data folder; each is read once."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.data_dir, name)
        return self._frames[name]
