"""Sales warehouse table definitions: schemas, primary keys, foreign keys and default values."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DATE = DateType()
TIMESTAMP = TimestampType()
GROSS_TOTAL = DecimalType(38, 2)
NET_TOTAL = DecimalType(38, 4)

# Defaults for missing values in sales and dimension rows.
UNKNOWN = "Unknown"
SALE_DEFAULTS = {"customer_id": UNKNOWN, "discount": 0, "return_status": "Not Returned"}
UNKNOWN_CUSTOMER = {"customer_id": UNKNOWN, "customer_name": "Unknown Customer"}
UNKNOWN_PRODUCT = {
    "product_name": "Unknown Product",
    "category": "Unknown Category",
    "sub_category": "Unknown Subcategory",
}
UNKNOWN_LOCATION = {
    "city": UNKNOWN,
    "state": UNKNOWN,
    "country": UNKNOWN,
    "region": UNKNOWN,
}


def build_schema(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build a schema of nullable columns, extending ``base`` or overriding its types in position."""
    types = {field.name: field.dataType for field in base or []} | columns
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


EXPORTED_SALE = build_schema(
    order_id=TEXT,
    order_date=TEXT,
    delivery_date=TEXT,
    customer_id=TEXT,
    customer_name=TEXT,
    city=TEXT,
    state=TEXT,
    region=TEXT,
    product_id=TEXT,
    product_name=TEXT,
    category=TEXT,
    sub_category=TEXT,
    salesperson_id=TEXT,
    salesperson_name=TEXT,
    order_quantity=INT,
    unit_price=DecimalType(10, 2),
    total_price=DecimalType(12, 2),
    discount=DecimalType(5, 2),
    payment_method=TEXT,
    return_status=TEXT,
)
RAW_SALES = build_schema(EXPORTED_SALE, loaded_at=TIMESTAMP)
STAGED_SALES = build_schema(RAW_SALES, order_date=DATE, delivery_date=DATE)
CLEAN_SALES = build_schema(EXPORTED_SALE, order_date=DATE, delivery_date=DATE)
FACT_SALES = build_schema(
    order_id=TEXT,
    customer_id=TEXT,
    product_id=TEXT,
    salesperson_id=TEXT,
    date_id=BIGINT,
    order_quantity=INT,
    total_price=DecimalType(12, 2),
    discount=DecimalType(5, 2),
    return_status=TEXT,
)

SCHEMAS = {
    "export_lines": build_schema(file_name=TEXT, line_no=BIGINT, line_text=TEXT),
    "raw_sales": RAW_SALES,
    "sales_staging": STAGED_SALES,
    "sales_staging_backup": STAGED_SALES,
    "sales_clean": CLEAN_SALES,
    "sales_clean_backup": CLEAN_SALES,
    "sales_rejects": build_schema(CLEAN_SALES, reason=TEXT),
    "fact_sales": FACT_SALES,
    "sales_published": FACT_SALES,
    "dim_customers": build_schema(
        customer_id=TEXT, customer_name=TEXT, city=TEXT, state=TEXT, region=TEXT
    ),
    "dim_products": build_schema(
        product_id=TEXT,
        product_name=TEXT,
        category=TEXT,
        sub_category=TEXT,
        unit_price=DecimalType(19, 4),
    ),
    "dim_salesperson": build_schema(salesperson_id=TEXT, salesperson_name=TEXT),
    "dim_dates": build_schema(
        date_id=BIGINT,
        order_date=DATE,
        delivery_date=DATE,
        year=INT,
        month=INT,
        quarter=INT,
    ),
    "dim_locations": build_schema(
        location_id=BIGINT,
        customer_id=TEXT,
        city=TEXT,
        state=TEXT,
        country=TEXT,
        region=TEXT,
    ),
    "product_costs": build_schema(product_id=TEXT, unit_cost=DecimalType(12, 4)),
    "product_offers": build_schema(
        offer_id=BIGINT,
        product_id=TEXT,
        offer_date=DATE,
        discount=DecimalType(5, 2),
        shoppers=INT,
    ),
    "slicer_selections": build_schema(
        selection_id=BIGINT,
        year_list=ArrayType(INT),
        category_list=ArrayType(TEXT),
        state_list=ArrayType(TEXT),
        region_list=ArrayType(TEXT),
    ),
    "monthly_summary": build_schema(
        year=INT,
        month=INT,
        sale_count=BIGINT,
        added_count=BIGINT,
        order_count=BIGINT,
        revenue=GROSS_TOTAL,
        net_revenue=NET_TOTAL,
    ),
    "star_rules": build_schema(
        duplicates=TEXT, date_match=TEXT, ignore_case=BooleanType()
    ),
    "latest_prices": build_schema(
        product_id=TEXT, unit_price=DecimalType(19, 4), price_date=DATE
    ),
    "daily_revenue": build_schema(
        order_date=DATE,
        region=TEXT,
        sale_count=BIGINT,
        revenue=GROSS_TOTAL,
        net_revenue=NET_TOTAL,
        profit=NET_TOTAL,
    ),
    "quality_counts": build_schema(
        load_date=DATE,
        row_count=BIGINT,
        undated=BIGINT,
        inverted=BIGINT,
        null_customers=BIGINT,
        null_keys=BIGINT,
        null_discounts=BIGINT,
        negative_discounts=BIGINT,
    ),
}

# Lookup tables that provide sale attributes. The first column of each is its primary key.
ATTRIBUTE_TABLES = (
    "dim_customers",
    "dim_products",
    "product_costs",
    "dim_salesperson",
    "dim_dates",
)
SCHEMAS["sales_flat"] = build_schema(
    FACT_SALES,
    **{
        field.name: field.dataType
        for name in ATTRIBUTE_TABLES
        for field in SCHEMAS[name]
    },
    net_revenue=NET_TOTAL,
    profit=NET_TOTAL,
    split_order=TEXT,
)

# Partition columns by table. Partitioned tables only support a full overwrite.
PARTITION_COLUMNS = {"sales_flat": ("year",)}

# These tables are sorted within each file, so selective scans can skip most pages.
SORT_COLUMNS = {"fact_sales": ("date_id",)}

# Ingestion metadata columns written by some loads. Compaction preserves them.
METADATA_COLUMNS = {
    "fact_sales": {"order_date": DATE, "loaded_at": TIMESTAMP, "batch_start": DATE},
    "raw_sales": {"file_name": TEXT},
}

# Primary key columns by table. Upserts match rows on these.
PRIMARY_KEYS = {
    "sales_clean": ("order_id",),
    "fact_sales": ("order_id", "product_id"),
    "sales_published": ("order_id",),
    "dim_customers": ("customer_id",),
    "dim_products": ("product_id",),
    "dim_salesperson": ("salesperson_id",),
    "dim_dates": ("date_id",),
    "dim_locations": ("location_id",),
    "product_costs": ("product_id",),
    "monthly_summary": ("year", "month"),
    "latest_prices": ("product_id",),
    "daily_revenue": ("order_date", "region"),
    "quality_counts": ("load_date",),
}

# The fact table's foreign keys, mapped to the dimension tables they reference.
FOREIGN_KEYS = {
    "customer_id": "dim_customers",
    "product_id": "dim_products",
    "salesperson_id": "dim_salesperson",
    "date_id": "dim_dates",
}
STAR_TABLES = (*FOREIGN_KEYS.values(), "fact_sales")
SALE_KEY = PRIMARY_KEYS["fact_sales"]
SALE_DATE_COLUMNS = ("order_date", "delivery_date")
ID_COLUMNS = ("order_id", "customer_id", "product_id", "salesperson_id")
