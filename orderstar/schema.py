"""Column layouts of the order-line warehouse.

An extract is a CSV of 53 named source columns. Landing keeps every column,
renames the header to lower snake case and adds the snapshot name and landing
time. Staging keeps 45 columns under analyst-facing names and parses the two
date texts. The star is one fact and five dimensions.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 53 source headers of an extract, in file order, each with the name and
# type it lands under. A header binds by name, never by position.
SOURCE_COLUMNS: list[tuple[str, str, str]] = [
    ("Type", "type", "string"),
    ("Days for shipping (real)", "days_for_shipping_real", "bigint"),
    ("Days for shipment (scheduled)", "days_for_shipment_scheduled", "bigint"),
    ("Benefit per order", "benefit_per_order", "double"),
    ("Sales per customer", "sales_per_customer", "double"),
    ("Delivery Status", "delivery_status", "string"),
    ("Late_delivery_risk", "late_delivery_risk", "bigint"),
    ("Category Id", "category_id", "bigint"),
    ("Category Name", "category_name", "string"),
    ("Customer City", "customer_city", "string"),
    ("Customer Country", "customer_country", "string"),
    ("Customer Email", "customer_email", "string"),
    ("Customer Fname", "customer_fname", "string"),
    ("Customer Id", "customer_id", "bigint"),
    ("Customer Lname", "customer_lname", "string"),
    ("Customer Password", "customer_password", "string"),
    ("Customer Segment", "customer_segment", "string"),
    ("Customer State", "customer_state", "string"),
    ("Customer Street", "customer_street", "string"),
    ("Customer Zipcode", "customer_zipcode", "double"),
    ("Department Id", "department_id", "bigint"),
    ("Department Name", "department_name", "string"),
    ("Latitude", "latitude", "double"),
    ("Longitude", "longitude", "double"),
    ("Market", "market", "string"),
    ("Order City", "order_city", "string"),
    ("Order Country", "order_country", "string"),
    ("Order Customer Id", "order_customer_id", "bigint"),
    ("order date (DateOrders)", "order_date_text", "string"),
    ("Order Id", "order_id", "bigint"),
    ("Order Item Cardprod Id", "order_item_cardprod_id", "bigint"),
    ("Order Item Discount", "order_item_discount", "double"),
    ("Order Item Discount Rate", "order_item_discount_rate", "double"),
    ("Order Item Id", "order_item_id", "bigint"),
    ("Order Item Product Price", "order_item_product_price", "double"),
    ("Order Item Profit Ratio", "order_item_profit_ratio", "double"),
    ("Order Item Quantity", "order_item_quantity", "bigint"),
    ("Sales", "sales", "double"),
    ("Order Item Total", "order_item_total", "double"),
    ("Order Profit Per Order", "order_profit_per_order", "double"),
    ("Order Region", "order_region", "string"),
    ("Order State", "order_state", "string"),
    ("Order Status", "order_status", "string"),
    ("Order Zipcode", "order_zipcode", "double"),
    ("Product Card Id", "product_card_id", "bigint"),
    ("Product Category Id", "product_category_id", "bigint"),
    ("Product Description", "product_description", "string"),
    ("Product Image", "product_image", "string"),
    ("Product Name", "product_name", "string"),
    ("Product Price", "product_price", "double"),
    ("Product Status", "product_status", "bigint"),
    ("shipping date (DateOrders)", "shipping_date_text", "string"),
    ("Shipping Mode", "shipping_mode", "string"),
]

SOURCE_HEADERS: list[str] = [header for header, _, _ in SOURCE_COLUMNS]
EXTRACT_COLUMNS: list[str] = [name for _, name, _ in SOURCE_COLUMNS]
LANDED_COLUMNS: list[str] = EXTRACT_COLUMNS + ["snapshot", "landed_at"]

_SPARK_TYPES = {"string": T.StringType(), "bigint": T.LongType(), "double": T.DoubleType()}

EXTRACT_SCHEMA = T.StructType(
    [T.StructField(name, _SPARK_TYPES[kind], True) for _, name, kind in SOURCE_COLUMNS]
)
LANDED_SCHEMA = T.StructType(
    EXTRACT_SCHEMA.fields
    + [
        T.StructField("snapshot", T.StringType(), True),
        T.StructField("landed_at", T.TimestampNTZType(), True),
    ]
)

# Staged column name -> landed column it copies. order_date and shipping_date
# are parsed from the two date texts instead (see functions.dates).
STAGED_FROM_LANDED: list[tuple[str, str]] = [
    ("order_id", "order_id"),
    ("order_item_id", "order_item_id"),
    ("order_customer_id", "order_customer_id"),
    ("order_date", "order_date_text"),
    ("shipping_date", "shipping_date_text"),
    ("customer_id", "customer_id"),
    ("customer_first_name", "customer_fname"),
    ("customer_last_name", "customer_lname"),
    ("customer_email", "customer_email"),
    ("customer_segment", "customer_segment"),
    ("customer_city", "customer_city"),
    ("customer_state", "customer_state"),
    ("customer_country", "customer_country"),
    ("customer_zipcode", "customer_zipcode"),
    ("product_id", "product_card_id"),
    ("product_name", "product_name"),
    ("category_id", "category_id"),
    ("category_name", "category_name"),
    ("department_id", "department_id"),
    ("department_name", "department_name"),
    ("product_price", "product_price"),
    ("order_city", "order_city"),
    ("order_state", "order_state"),
    ("order_country", "order_country"),
    ("order_region", "order_region"),
    ("market", "market"),
    ("latitude", "latitude"),
    ("longitude", "longitude"),
    ("shipping_mode", "shipping_mode"),
    ("order_status", "order_status"),
    ("shipping_days_real", "days_for_shipping_real"),
    ("shipping_days_scheduled", "days_for_shipment_scheduled"),
    ("delivery_status", "delivery_status"),
    ("late_delivery_risk", "late_delivery_risk"),
    ("order_type", "type"),
    ("quantity", "order_item_quantity"),
    ("sales", "sales"),
    ("discount", "order_item_discount"),
    ("discount_rate", "order_item_discount_rate"),
    ("item_price", "order_item_product_price"),
    ("item_total", "order_item_total"),
    ("benefit_per_order", "benefit_per_order"),
    ("profit_ratio", "order_item_profit_ratio"),
    ("profit_per_order", "order_profit_per_order"),
    ("sales_per_customer", "sales_per_customer"),
]
STAGED_COLUMNS: list[str] = [staged for staged, _ in STAGED_FROM_LANDED]

FACT_COLUMNS: list[str] = [
    "order_id", "order_item_id", "customer_id", "product_id", "geography_id",
    "shipping_id", "order_date_key", "shipping_date_key", "shipping_days_real",
    "shipping_days_scheduled", "shipping_delay_days", "late_delivery_risk",
    "delivery_status", "order_type", "quantity", "sales", "discount",
    "discount_rate", "item_price", "item_total", "benefit_per_order",
    "profit_ratio", "profit_per_order", "sales_per_customer",
]

CUSTOMER_ATTRIBUTES: list[str] = [
    "customer_first_name", "customer_last_name", "customer_email",
    "customer_segment", "customer_city", "customer_state", "customer_country",
    "customer_zipcode",
]
PRODUCT_ATTRIBUTES: list[str] = [
    "product_name", "category_id", "category_name", "department_id",
    "department_name", "product_price",
]
DESTINATION_COLUMNS: list[str] = [
    "order_city", "order_state", "order_country", "order_region", "market",
]
STAR_TABLES: list[str] = [
    "fact_order_items", "dim_customer", "dim_product", "dim_geography",
    "dim_shipping", "dim_date",
]

# Markets, in the column order of the mode-by-market grid.
MARKETS: list[tuple[str, str]] = [
    ("Europe", "europe"),
    ("LATAM", "latam"),
    ("Pacific Asia", "pacific_asia"),
    ("USCA", "usca"),
    ("Africa", "africa"),
]
