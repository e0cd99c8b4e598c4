"""Definitions of the marketplace's raw tables: columns, logical types and keys."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from martwright.functions.conversions import LogicalType, lenient_sql

TEXT = LogicalType.TEXT
WHOLE = LogicalType.WHOLE
MONEY = LogicalType.MONEY
REAL = LogicalType.REAL
TIME = LogicalType.TIMESTAMP


@dataclass(frozen=True, eq=False)
class RawTable:
    """A source table. All its columns are stored as strings; `model` is its typed staging view."""

    name: str
    model: str
    columns: Mapping[str, LogicalType]
    key: tuple[str, ...] = ()
    renames: Mapping[str, str] = field(default_factory=dict)

    @property
    def text_schema(self) -> str:
        return ", ".join(f"{column} string" for column in self.columns)

    @property
    def strict_columns(self) -> dict[str, LogicalType]:
        """The columns for which staging rejects values that fail to cast.

        Geocoded coordinates are excluded: they are inherently noisy, so invalid ones become null.
        """
        return {
            name: logical_type
            for name, logical_type in self.columns.items()
            if logical_type not in (TEXT, REAL)
        }

    @property
    def typed_key(self) -> list[str]:
        """SQL expressions casting the key columns to their logical types, so '1.0' equals '1'."""
        key_types = {column: self.columns[column] for column in self.key}
        return [
            name if logical_type is TEXT else lenient_sql(name, logical_type)
            for name, logical_type in key_types.items()
        ]

    @property
    def bucket_column(self) -> str:
        """The key column used for bucketing. All rows of an order share a bucket."""
        return "order_id" if "order_id" in self.key else self.key[0]


ORDERS = RawTable(
    name="raw_orders",
    model="stg_orders",
    key=("order_id",),
    columns={
        "order_id": TEXT,
        "customer_id": TEXT,
        "order_status": TEXT,
        "order_purchase_timestamp": TIME,
        "order_approved_at": TIME,
        "order_delivered_carrier_date": TIME,
        "order_delivered_customer_date": TIME,
        "order_estimated_delivery_date": TIME,
    },
)
ITEMS = RawTable(
    name="raw_order_items",
    model="stg_order_items",
    key=("order_id", "order_item_id"),
    columns={
        "order_id": TEXT,
        "order_item_id": WHOLE,
        "product_id": TEXT,
        "seller_id": TEXT,
        "shipping_limit_date": TIME,
        "price": MONEY,
        "freight_value": MONEY,
    },
)
PAYMENTS = RawTable(
    name="raw_order_payments",
    model="stg_order_payments",
    key=("order_id", "payment_sequential"),
    columns={
        "order_id": TEXT,
        "payment_sequential": WHOLE,
        "payment_type": TEXT,
        "payment_installments": WHOLE,
        "payment_value": MONEY,
    },
)
REVIEWS = RawTable(
    name="raw_order_reviews",
    model="stg_reviews",
    key=("review_id", "order_id"),
    columns={
        "review_id": TEXT,
        "order_id": TEXT,
        "review_score": WHOLE,
        "review_comment_title": TEXT,
        "review_comment_message": TEXT,
        "review_creation_date": TIME,
        "review_answer_timestamp": TIME,
    },
)
CUSTOMERS = RawTable(
    name="raw_customers",
    model="stg_customers",
    key=("customer_id",),
    columns={
        "customer_id": TEXT,
        "customer_unique_id": TEXT,
        "customer_zip_code_prefix": TEXT,
        "customer_city": TEXT,
        "customer_state": TEXT,
    },
)
PRODUCTS = RawTable(
    name="raw_products",
    model="stg_products",
    key=("product_id",),
    columns={
        "product_id": TEXT,
        "product_category_name": TEXT,
        "product_name_lenght": WHOLE,
        "product_description_lenght": WHOLE,
        "product_photos_qty": WHOLE,
        "product_weight_g": WHOLE,
        "product_length_cm": WHOLE,
        "product_height_cm": WHOLE,
        "product_width_cm": WHOLE,
    },
    renames={
        "product_name_lenght": "product_name_length",
        "product_description_lenght": "product_description_length",
    },
)
SELLERS = RawTable(
    name="raw_sellers",
    model="stg_sellers",
    key=("seller_id",),
    columns={
        "seller_id": TEXT,
        "seller_zip_code_prefix": TEXT,
        "seller_city": TEXT,
        "seller_state": TEXT,
    },
)
CATEGORIES = RawTable(
    name="raw_category_translation",
    model="stg_category_translation",
    key=("product_category_name",),
    columns={"product_category_name": TEXT, "product_category_name_english": TEXT},
)
GEOLOCATION = RawTable(
    name="raw_geolocation",
    model="stg_geolocation",
    columns={
        "geolocation_zip_code_prefix": TEXT,
        "geolocation_lat": REAL,
        "geolocation_lng": REAL,
        "geolocation_city": TEXT,
        "geolocation_state": TEXT,
    },
)

# The tables of a full export, in load order.
RAW_TABLES = (
    CUSTOMERS,
    GEOLOCATION,
    ITEMS,
    PAYMENTS,
    REVIEWS,
    ORDERS,
    PRODUCTS,
    SELLERS,
    CATEGORIES,
)
TABLES_BY_NAME = {table.name: table for table in RAW_TABLES}

# The tables covered by the change feed.
FEED_TABLES = (ORDERS, ITEMS, PAYMENTS, REVIEWS, CUSTOMERS, PRODUCTS, SELLERS)

# The source tables of the enriched table.
CORE_TABLES = (*FEED_TABLES, CATEGORIES)
