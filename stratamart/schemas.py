"""Schemas of the source, bronze and silver tables. All columns are nullable."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

CUSTOMERS = "crm_cust_info"
PRODUCTS = "crm_prd_info"
SALES = "crm_sales_details"
LOCATIONS = "erp_loc_a101"
DEMOGRAPHICS = "erp_cust_az12"
CATEGORIES = "erp_px_cat_g1v2"

CUSTOMER_DELTA = "crm_cust_delta"
PRODUCT_DELTA = "crm_prd_delta"
SALES_DELTA = "crm_sales_delta"
DELTAS = {CUSTOMERS: CUSTOMER_DELTA, PRODUCTS: PRODUCT_DELTA, SALES: SALES_DELTA}
EXTRACT_LINES = "extract_lines"

# Default load timestamps for the full load and for the incremental merge of the subsequent
# daily extracts.
FULL_LOAD_TIME = datetime(2025, 1, 1)
DELTA_LOAD_TIME = datetime(2025, 2, 1)
LOAD_TIME_COLUMN = "dwh_create_date"

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DATE = DateType()


def layout(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Merge ``base_schemas`` and ``columns`` in order; a redefined column changes type in place."""
    types = {
        field.name: field.dataType for schema in base_schemas for field in schema
    } | columns
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def without(schema: StructType, *columns: str) -> StructType:
    """Return ``schema`` without the given columns."""
    return StructType([field for field in schema if field.name not in columns])


def with_load_time_field(schema: StructType) -> StructType:
    """Return ``schema`` with the silver layer's load timestamp column appended."""
    return layout(schema, **{LOAD_TIME_COLUMN: TimestampNTZType()})


# Tables are listed in load order. CSV fields map to these columns by position.
BRONZE = {
    CUSTOMERS: layout(
        cst_id=BIGINT,
        cst_key=TEXT,
        cst_firstname=TEXT,
        cst_lastname=TEXT,
        cst_marital_status=TEXT,
        cst_gndr=TEXT,
        cst_create_date=DATE,
    ),
    PRODUCTS: layout(
        prd_id=BIGINT,
        prd_key=TEXT,
        prd_nm=TEXT,
        prd_cost=INT,
        prd_line=TEXT,
        prd_start_dt=DATE,
        prd_end_dt=DATE,
    ),
    SALES: layout(
        sls_ord_num=TEXT,
        sls_prd_key=TEXT,
        sls_cust_id=BIGINT,
        sls_order_dt=INT,
        sls_ship_dt=INT,
        sls_due_dt=INT,
        sls_sales=INT,
        sls_quantity=INT,
        sls_price=INT,
    ),
    LOCATIONS: layout(cid=TEXT, cntry=TEXT),
    DEMOGRAPHICS: layout(cid=TEXT, bdate=DATE, gen=TEXT),
    CATEGORIES: layout(id=TEXT, cat=TEXT, subcat=TEXT, maintenance=TEXT),
}

# Path of each table's CSV file, relative to the base folder of the CRM and ERP extracts.
SOURCE_FILES = {
    CUSTOMERS: "source_crm/cust_info.csv",
    PRODUCTS: "source_crm/prd_info.csv",
    SALES: "source_crm/sales_details.csv",
    LOCATIONS: "source_erp/LOC_A101.csv",
    DEMOGRAPHICS: "source_erp/CUST_AZ12.csv",
    CATEGORIES: "source_erp/PX_CAT_G1V2.csv",
}

# Schema of each bronze table after cleaning, before the load timestamp is added.
CLEANED = BRONZE | {
    PRODUCTS: layout(layout(prd_id=BIGINT, cat_id=TEXT), BRONZE[PRODUCTS]),
    SALES: layout(
        BRONZE[SALES],
        sls_order_dt=DATE,
        sls_ship_dt=DATE,
        sls_due_dt=DATE,
        sls_sales=BIGINT,
        sls_price=BIGINT,
    ),
}

SILVER = {table: with_load_time_field(schema) for table, schema in CLEANED.items()}

SOURCES = BRONZE | {
    CUSTOMER_DELTA: layout(BRONZE[CUSTOMERS], extract_date=DATE),
    PRODUCT_DELTA: layout(BRONZE[PRODUCTS], extract_date=DATE),
    SALES_DELTA: layout(BRONZE[SALES], extract_date=DATE),
    EXTRACT_LINES: layout(
        file_id=BIGINT, line_no=BIGINT, source_name=TEXT, line_text=TEXT
    ),
}
