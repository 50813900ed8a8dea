"""Star schema with a sales fact table and customer and product dimensions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratamart import schemas
from stratamart.functions.text import normalize_key, normalize_text_key
from stratamart.operators.cleansing import coalesce_sources
from stratamart.operators.copies import COPY_COUNT_COLUMN, collapse_duplicates
from stratamart.operators.history import current_rows
from stratamart.operators.joins import Lookup, enrich, hot_key_rows, hint_sort_merge
from stratamart.operators.numbering import add_surrogate_key
from stratamart.operators.rows import first_rows, project_rename
from stratamart.plans.cleaning import make_cleaning_reader
from stratamart.session import materialize
from stratamart.sources.parquet import TableReader, make_folder_reader

# Map silver column names to their business names in gold, in gold column order.
CUSTOMER_RENAMES = {
    "cst_id": "customer_id",
    "cst_key": "customer_number",
    "cst_firstname": "first_name",
    "cst_lastname": "last_name",
    "cntry": "country",
    "cst_marital_status": "marital_status",
    "cst_gndr": "gender",
    "bdate": "birthdate",
    "cst_create_date": "create_date",
}
PRODUCT_RENAMES = {
    "prd_id": "product_id",
    "prd_key": "product_number",
    "prd_nm": "product_name",
    "cat_id": "category_id",
    "cat": "category",
    "subcat": "subcategory",
    "maintenance": "maintenance",
    "prd_cost": "cost",
    "prd_line": "product_line",
    "prd_start_dt": "start_date",
}
SALES_RENAMES = {
    "sls_ord_num": "order_number",
    "sls_prd_key": "product_number",
    "sls_cust_id": "customer_id",
    "sls_order_dt": "order_date",
    "sls_ship_dt": "shipping_date",
    "sls_due_dt": "due_date",
    "sls_sales": "sales_amount",
    "sls_quantity": "quantity",
    "sls_price": "price",
}

# Sort order for assigning each dimension's surrogate keys. The remaining columns break ties.
CUSTOMER_SORT_COLUMNS = ["customer_id", "country", "gender", "birthdate"]
PRODUCT_SORT_COLUMNS = ["start_date", "product_number"]

FACT_SCHEMA = schemas.layout(
    order_number=schemas.TEXT,
    product_key=schemas.BIGINT,
    customer_key=schemas.BIGINT,
    order_date=schemas.DATE,
    shipping_date=schemas.DATE,
    due_date=schemas.DATE,
    sales_amount=schemas.BIGINT,
    quantity=schemas.INT,
    price=schemas.BIGINT,
)


def join_customer_sources(read_silver: TableReader) -> DataFrame:
    """Left join CRM customers to both ERP tables, tracking duplicate matches with a copy count."""
    join_key = normalize_text_key("cid").alias("cid")
    demographics_df = collapse_duplicates(
        read_silver(schemas.DEMOGRAPHICS), join_key, "bdate", "gen"
    )
    locations_df = collapse_duplicates(
        read_silver(schemas.LOCATIONS), join_key, "cntry"
    )
    return enrich(
        read_silver(schemas.CUSTOMERS),
        Lookup(hint_sort_merge(demographics_df), "cst_key", "cid", ["bdate", "gen"]),
        Lookup(hint_sort_merge(locations_df), "cst_key", "cid", ["cntry"]),
    )


def with_categories(products_df: DataFrame, categories_df: DataFrame) -> DataFrame:
    """Left join cleaned product versions to the category lookup table."""
    return enrich(
        products_df,
        Lookup(categories_df, "cat_id", "id", ["cat", "subcat", "maintenance"]),
    )


def best_sellers(sales_df: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Return a broadcastable lookup of numbers and keys for the products with the most sales lines."""
    product_lookup = Lookup(
        dim_products, "sls_prd_key", "product_number", ["product_key"]
    )
    return hot_key_rows(sales_df, product_lookup)


def resolve_keys(
    sales_df: DataFrame,
    dim_products: DataFrame,
    dim_customers: DataFrame,
    unnumbered: StarSchema | None = None,
    popular: DataFrame | None = None,
) -> DataFrame:
    """Rename cleaned sales columns to their business names and look up dimension surrogate keys.

    Unmatched lines get a null key; lines with multiple matches produce one row per match. If the
    dimensions are not persisted, pass their star schema as ``unnumbered`` so that hot key detection
    can skip surrogate key generation. ``popular`` takes the materialized output of ``best_sellers``;
    lines for those products are shuffled only once.
    """

    def build_lookup(
        dim_df: DataFrame, natural_key: str, key: str, sizing_df: DataFrame | None
    ) -> Lookup:
        return Lookup(
            dim_df, natural_key, natural_key, [key], salt=key, sized_by=sizing_df
        )

    products_df = unnumbered and unnumbered.products
    return enrich(
        project_rename(sales_df, SALES_RENAMES),
        replace(
            build_lookup(dim_products, "product_number", "product_key", products_df),
            frequent=popular,
        ),
        build_lookup(
            dim_customers,
            "customer_id",
            "customer_key",
            unnumbered and unnumbered.customers,
        ),
    )


def build_fact(
    sales_df: DataFrame,
    dim_products: DataFrame,
    dim_customers: DataFrame,
    popular: DataFrame | None = None,
) -> DataFrame:
    """Build the fact table from cleaned sales lines, replacing natural keys with surrogate keys."""
    resolved_df = resolve_keys(sales_df, dim_products, dim_customers, popular=popular)
    return resolved_df.select(*FACT_SCHEMA.names)


class StarSchema:
    """A star schema built from silver tables and exposed as lazy DataFrames.

    Reports can avoid building the fact table and joining it back to the dimensions by starting
    from ``lines`` and adding attributes with ``with_products`` and ``with_customers``. These return
    the fact rows with a copy count in place of join duplicates. Aggregating between the two joins
    reduces shuffle volume.
    """

    def __init__(self, read_silver: TableReader):
        self.silver = read_silver

    @classmethod
    def over_folder(
        cls,
        spark: SparkSession,
        data_dir: str,
        load_time: datetime = schemas.FULL_LOAD_TIME,
    ) -> StarSchema:
        """Create a star schema from a folder of raw tables, cleaning them on read."""
        return cls(make_cleaning_reader(make_folder_reader(spark, data_dir), load_time))

    @cached_property
    def customers(self) -> DataFrame:
        """Customer dimension rows with copy counts and no surrogate keys. CRM gender takes precedence."""
        merged_df = coalesce_sources(
            join_customer_sources(self.silver), "cst_gndr", "gen", out="cst_gndr"
        )
        return project_rename(
            merged_df, CUSTOMER_RENAMES | {COPY_COUNT_COLUMN: COPY_COUNT_COLUMN}
        )

    @cached_property
    def products(self) -> DataFrame:
        """Current product versions with their categories, before surrogate keys are assigned."""
        current_df = current_rows(self.silver(schemas.PRODUCTS), "prd_end_dt")
        enriched_df = with_categories(current_df, self.silver(schemas.CATEGORIES))
        return project_rename(enriched_df, PRODUCT_RENAMES)

    @cached_property
    def lines(self) -> DataFrame:
        """Cleaned sales lines with business column names and natural keys."""
        return project_rename(self.silver(schemas.SALES), SALES_RENAMES)

    @cached_property
    def dim_customers(self) -> DataFrame:
        """The customer dimension. Surrogate keys are not stable across loads."""
        return add_surrogate_key(self.customers, CUSTOMER_SORT_COLUMNS, "customer_key")

    @cached_property
    def customer_countries(self) -> DataFrame:
        """The surrogate key, ID and country of ``dim_customers``, computed without its other columns.

        ID and country are the leading sort columns, so each pair gets the same keys as in the
        full dimension.
        """
        sort_cols = CUSTOMER_SORT_COLUMNS[:2]
        return add_surrogate_key(
            self.customers.select(*sort_cols, COPY_COUNT_COLUMN),
            sort_cols,
            "customer_key",
        )

    @cached_property
    def dim_products(self) -> DataFrame:
        """The product dimension. Surrogate keys are not stable across loads."""
        return add_surrogate_key(self.products, PRODUCT_SORT_COLUMNS, "product_key")

    @cached_property
    def fact_sales(self) -> DataFrame:
        """The sales fact table at order-line grain."""
        return self._fact_of(self.silver(schemas.SALES))

    def fact_over(self, dim_products: DataFrame, dim_customers: DataFrame) -> DataFrame:
        """Build the fact table against persisted dimensions. Runs a Spark job to find hot product keys."""
        sales_df = self.silver(schemas.SALES)
        hot_products_df = materialize(
            best_sellers(sales_df, dim_products), "best-sellers"
        )
        return build_fact(sales_df, dim_products, dim_customers, hot_products_df)

    def preview_fact(self, limit: int) -> DataFrame:
        """Return up to ``limit`` arbitrary fact rows, built from at most that many sales lines."""
        sales_df = first_rows(self.silver(schemas.SALES), limit)
        return first_rows(self._fact_of(sales_df), limit)

    def with_customers(self, df: DataFrame, *columns: str) -> DataFrame:
        """Left join the customer dimension on ``customer_id``, adding ``columns`` and ``has_customer``.

        Copy counts include each row once per matching dimension row, or once if it is unmatched.
        """
        return _join_dimension(
            df, self.customers, "customer_id", "has_customer", columns
        )

    def with_products(self, df: DataFrame, *columns: str) -> DataFrame:
        """Left join the product dimension on ``product_number``, adding ``columns`` and ``has_product``.

        Copy counts include each row once per matching dimension row, or once if it is unmatched.
        """
        return _join_dimension(
            df, self.products, "product_number", "has_product", columns
        )

    def _fact_of(self, sales_df: DataFrame) -> DataFrame:
        resolved_df = resolve_keys(
            sales_df, self.dim_products, self.dim_customers, unnumbered=self
        )
        return resolved_df.select(*FACT_SCHEMA.names)


def _join_dimension(
    df: DataFrame,
    dim_df: DataFrame,
    join_key: str,
    match_flag: str,
    columns: Sequence[str],
) -> DataFrame:
    lookup_df = collapse_duplicates(
        dim_df, normalize_key(dim_df, join_key).alias(join_key), *columns
    )
    lookup_df = lookup_df.withColumn(match_flag, F.lit(True))
    joined_df = enrich(
        df, Lookup(lookup_df, join_key, join_key, [*columns, match_flag])
    )
    return joined_df.withColumn(match_flag, F.isnotnull(match_flag))
