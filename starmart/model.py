"""Warehouse model: a snowflake schema of five dimensions and two fact tables in the ``gold`` namespace."""

from starmart.schema import (
    MONEY_TYPE,
    MONEY_TOTAL_TYPE,
    Field,
    ForeignKey,
    Partition,
    Table,
)

GOLD = "gold"
QUARANTINE = "quarantine"
STAGING = "staging"
CONTROL = "control"
MARTS = "marts"
ARCHIVE = "archive"

UNKNOWN = "Unknown"

# Converts a yyyyMMdd date id to days since the Unix epoch. An invalid month or day yields null.
_DAY_NUMBER_SQL = """
    CASE WHEN {key} div 100 % 100 BETWEEN 1 AND 12 THEN
        CASE WHEN {key} % 100 BETWEEN 1 AND 28
               OR {key} % 100 BETWEEN 29 AND day(last_day(make_date({key} div 10000, {key} div 100 % 100, 1)))
             THEN unix_date(make_date({key} div 10000, {key} div 100 % 100, {key} % 100)) END
    END"""

DIM_TIME = Table(
    GOLD,
    "dim_time",
    (
        Field("date_id", "int", required=True),
        Field("full_date", "date", required=True),
        Field("day", "int", required=True),
        Field("month", "int", required=True),
        Field("year", "int", required=True),
        Field("quarter", "int", required=True),
        Field("day_of_week", "int", required=True),
        Field("day_name", required=True, max_length=20),
        Field("month_name", required=True, max_length=20),
        Field("week_of_year", "int", required=True),
    ),
    primary_key="date_id",
    key_ordinal=_DAY_NUMBER_SQL,
)

DIM_CATEGORY = Table(
    GOLD,
    "dim_category",
    (
        Field("category_id", "int", required=True),
        Field("category", required=True, max_length=100),
        Field("subcategory", required=True, max_length=100),
        Field("maintenance_flag", required=True, max_length=3),
    ),
    primary_key="category_id",
)

DIM_CUSTOMER = Table(
    GOLD,
    "dim_customer",
    (
        Field("customer_id", "int", required=True),
        Field("customer_key", required=True, max_length=50),
        Field("first_name", max_length=100),
        Field("last_name", max_length=100),
        Field("gender", max_length=10),
        Field("marital_status", max_length=10),
        Field("birth_date", "date"),
    ),
    primary_key="customer_id",
    business_key=("customer_key",),
    sort_by=("customer_key",),
)

DIM_LOCATION = Table(
    GOLD,
    "dim_location",
    (
        Field("location_id", "int", required=True),
        Field("country", required=True, max_length=100),
        Field("region", required=True, max_length=50),
    ),
    primary_key="location_id",
    business_key=("country",),
)

DIM_PRODUCT = Table(
    GOLD,
    "dim_product",
    (
        Field("product_id", "int", required=True),
        Field("product_key", required=True, max_length=50),
        Field("product_name", required=True, max_length=200),
        Field("product_line", max_length=50),
        Field("category_id", "int", required=True),
    ),
    primary_key="product_id",
    business_key=("product_key",),
    foreign_keys=(ForeignKey("fk_product_category", "category_id", DIM_CATEGORY),),
    sort_by=("product_key",),
)

FACT_PRODUCT_PRICE = Table(
    GOLD,
    "fact_product_price",
    (
        Field("product_price_id", "int", required=True),
        Field("product_id", "int", required=True),
        Field("start_date_id", "int", required=True),
        Field("end_date_id", "int"),
        Field("cost", MONEY_TYPE),
        Field("is_current", "boolean", required=True, default=False),
    ),
    primary_key="product_price_id",
    business_key=("product_id", "start_date_id"),
    foreign_keys=(
        ForeignKey("fk_price_product", "product_id", DIM_PRODUCT),
        ForeignKey("fk_price_start_date", "start_date_id", DIM_TIME),
        ForeignKey("fk_price_end_date", "end_date_id", DIM_TIME),
    ),
    partition=Partition("is_current", "boolean", "is_current"),
    sort_by=("product_id", "start_date_id"),
)

ORDER_MONTH = "order_month_id"

# No primary key: duplicate lines are valid. Month partitions support date filters and reloads, the sort
# order speeds up location and customer lookups, and Bloom filters cover the keys the sort can't cluster.
FACT_SALES = Table(
    GOLD,
    "fact_sales",
    (
        Field("order_id", required=True, max_length=20),
        Field("customer_id", "int", required=True),
        Field("product_id", "int", required=True),
        Field("order_date_id", "int", required=True),
        Field(
            "ship_date_id", "int", required=True, near=("order_date_id", "days_to_ship")
        ),
        Field(
            "due_date_id", "int", required=True, near=("order_date_id", "days_to_due")
        ),
        Field("location_id", "int", required=True),
        Field("quantity", "int", required=True),
        Field("sales_amount", MONEY_TYPE, required=True),
        Field("unit_price", MONEY_TYPE, required=True),
        Field("unit_cost", MONEY_TYPE),
        Field("days_to_ship", "int"),
        Field("days_to_due", "int"),
    ),
    foreign_keys=(
        ForeignKey("fk_sales_customer", "customer_id", DIM_CUSTOMER),
        ForeignKey("fk_sales_product", "product_id", DIM_PRODUCT),
        ForeignKey("fk_sales_order_date", "order_date_id", DIM_TIME),
        ForeignKey("fk_sales_ship_date", "ship_date_id", DIM_TIME),
        ForeignKey("fk_sales_due_date", "due_date_id", DIM_TIME),
        ForeignKey("fk_sales_location", "location_id", DIM_LOCATION),
    ),
    partition=Partition(ORDER_MONTH, "int", "order_date_id div 100"),
    sort_by=("location_id", "customer_id", "order_date_id"),
    bloom_filters=("order_id", "product_id"),
)

# In dependency order: parent tables come before their children.
WAREHOUSE_TABLES = (
    DIM_TIME,
    DIM_CATEGORY,
    DIM_CUSTOMER,
    DIM_LOCATION,
    DIM_PRODUCT,
    FACT_PRODUCT_PRICE,
    FACT_SALES,
)

# dim_category omits the source category code, which is the only way to map a product key to its category.
CATEGORY_CODES = Table(
    CONTROL, "category_codes", (Field("category_code"), Field("category_id", "int"))
)

# Audit table: one row of load metrics per source file loaded into the sales fact.
LOADED_FILES = Table(
    CONTROL,
    "loaded_sales_files",
    (
        Field("file_name"),
        Field("data_lines", "bigint"),
        Field("malformed_lines", "bigint"),
        Field("rejected_lines", "bigint"),
        Field("loaded_lines", "bigint"),
        Field("sales_amount", MONEY_TOTAL_TYPE),
        Field("gross_margin", MONEY_TOTAL_TYPE),
        Field("file_bytes", "bigint"),
    ),
)

# Audit table: one row of load metrics per delivery and extract date loaded into the sales fact.
LOADED_DAYS = Table(
    CONTROL,
    "loaded_sales_days",
    (
        Field("delivery"),
        Field("extracted_on", "date"),
        Field("source_lines", "bigint"),
        Field("loaded_lines", "bigint"),
        Field("rejected_lines", "bigint"),
        Field("sales_amount", MONEY_TOTAL_TYPE),
        Field("first_order_date", "date"),
        Field("last_order_date", "date"),
    ),
)

# Rows removed from the warehouse. These tables use its surrogate keys, so they last only until the next rebuild.
ARCHIVED_SALES = Table(
    ARCHIVE,
    "fact_sales",
    FACT_SALES.fields,
    partition=FACT_SALES.partition,
    sort_by=FACT_SALES.sort_by,
)
ARCHIVED_CUSTOMERS = Table(
    ARCHIVE, "dim_customer", DIM_CUSTOMER.fields, primary_key="customer_id"
)
MERGED_CUSTOMERS = Table(
    CONTROL,
    "merged_customers",
    (
        Field("customer_key"),
        Field("customer_id", "int"),
        Field("survivor_key"),
        Field("survivor_id", "int"),
    ),
)
