"""SQL definitions of the star schema, since the catalog only persists SQL views across sessions.

The views reference the silver tables, so they reflect the data at query time. They return the same
rows as ``StarSchema`` using the same techniques: duplicates are collapsed into counts, surrogate
keys are assigned per range partition, hot products are broadcast, and skewed natural keys are
salted. Every read repeats this work, so the fact view derives keys from only the columns it needs.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import SparkSession

from stratamart import schemas
from stratamart.functions.text import MISSING
from stratamart.operators.copies import COPIES_PER_SLICE
from stratamart.operators.joins import (
    FREQUENT_BYTES,
    MAX_FREQUENT_MATCHES,
    MAX_SALT_BUCKETS,
    ROW_BYTES,
    ROWS_PER_PART,
    salted_key_limits,
)
from stratamart.operators.numbering import range_count
from stratamart.plans import star
from stratamart.sources.catalog import Layer

# The fact view denormalized with the main customer and product attributes, at no extra join cost.
WIDE_SALES = "wide_sales"

# Below this many sales lines, shuffling them is cheaper than broadcasting the product's rows.
MIN_FREQUENT_LINES = 16

_FACT_COLUMNS = ", ".join(star.FACT_SCHEMA.names)


class _DimensionSql(NamedTuple):
    """SQL for a dimension's pre-aggregated rows, surrogate-keyed rows and join key (``match``).

    The join adds ``<name>_key`` to each sales line, plus ``columns`` in a struct called ``name``.
    """

    name: str
    counted: str
    numbered: str
    match: str
    columns: Sequence[str] = ()


def build_view_queries(silver: Layer, gold: Layer) -> dict[str, str]:
    """Return the query for each gold view, in dependency order."""
    # Both end in a shuffle that the repeated reads during surrogate key assignment can reuse.
    customers = f"(SELECT * FROM {gold.full_name('counted_customers')} DISTRIBUTE BY customer_id)"
    products = gold.full_name("counted_products")
    num_ranges = range_count(gold.spark)

    def build_keys_sql(
        counts_sql: str, sort_prefix: Sequence[str], key_column: str
    ) -> str:
        """Build surrogate key SQL from the leading sort columns, which alone determine their keys."""
        projected_sql = f"(SELECT {', '.join(sort_prefix)}, sum(copies) AS copies FROM {counts_sql} GROUP BY ALL)"
        return _surrogate_key_sql(
            projected_sql, sort_prefix, sort_prefix, key_column, num_ranges
        )

    dim_customers = _surrogate_key_sql(
        customers,
        star.CUSTOMER_RENAMES.values(),
        star.CUSTOMER_SORT_COLUMNS,
        "customer_key",
        num_ranges,
    )
    dim_products = _surrogate_key_sql(
        products,
        star.PRODUCT_RENAMES.values(),
        star.PRODUCT_SORT_COLUMNS,
        "product_key",
        num_ranges,
    )
    product_keys = build_keys_sql(products, star.PRODUCT_SORT_COLUMNS, "product_key")
    customer_keys = build_keys_sql(
        customers, star.CUSTOMER_SORT_COLUMNS[:1], "customer_key"
    )
    customer_keys_with_country = build_keys_sql(
        customers, star.CUSTOMER_SORT_COLUMNS[:2], "customer_key"
    )
    product = _DimensionSql("product", products, product_keys, _key("product_number"))
    customer = _DimensionSql("customer", customers, customer_keys, "customer_id")
    wide_sales_sql = _resolve_keys_sql(
        silver,
        product._replace(numbered=dim_products, columns=["product_number", "category"]),
        customer._replace(
            numbered=customer_keys_with_country, columns=["customer_id", "country"]
        ),
    )
    return {
        "counted_customers": _counted_customers_sql(silver),
        "counted_products": _counted_products_sql(silver),
        "dim_customers": dim_customers,
        "dim_products": dim_products,
        WIDE_SALES: f"SELECT {_FACT_COLUMNS}, customer.*, product.* FROM {wide_sales_sql}",
        "fact_sales": f"SELECT {_FACT_COLUMNS} FROM {_resolve_keys_sql(silver, product, customer)}",
    }


def _counted_customers_sql(silver: Layer) -> str:
    def build_counts_sql(table: str, columns: str) -> str:
        return f"""(
            SELECT {_key("cid")} AS number, {columns}, count(*) AS copies
            FROM {silver.full_name(table)} WHERE cid IS NOT NULL GROUP BY ALL
        )"""

    gender_expr = f"coalesce(nullif(cst_gndr, '{MISSING}'), gen, '{MISSING}')"
    aliases = {
        gender_expr if new == "gender" else old: new
        for old, new in star.CUSTOMER_RENAMES.items()
    }
    return f"""
        SELECT /*+ MERGE(people, places) */ {_column_aliases_sql(aliases)},
            coalesce(people.copies, 1) * coalesce(places.copies, 1) AS copies
        FROM {silver.full_name(schemas.CUSTOMERS)}
        LEFT JOIN {build_counts_sql(schemas.DEMOGRAPHICS, "bdate, gen")} AS people
            ON {_key("cst_key")} <=> people.number
        LEFT JOIN {build_counts_sql(schemas.LOCATIONS, "cntry")} AS places
            ON {_key("cst_key")} <=> places.number
    """


def _counted_products_sql(silver: Layer) -> str:
    return f"""
        SELECT {_column_aliases_sql(star.PRODUCT_RENAMES)}, count(*) AS copies
        FROM {silver.full_name(schemas.PRODUCTS)}
        LEFT JOIN {silver.full_name(schemas.CATEGORIES)} ON {_key("cat_id")} = {_key("id")}
        WHERE prd_end_dt IS NULL
        GROUP BY ALL
    """


def _surrogate_key_sql(
    counts_sql: str,
    columns: Collection[str],
    order: Sequence[str],
    key_column: str,
    num_ranges: int,
) -> str:
    """Build the SQL equivalent of ``numbering.add_surrogate_key`` for rows with copy counts.

    The row count does not depend on the keys, so queries that omit the key skip key assignment.
    """
    select_list = ", ".join(columns)
    sort_key = ", ".join(
        [*order, *(name for name in columns if name not in order), "skipped"]
    )
    strides = ", ".join(
        str(1 << bit) for bit in reversed(range(num_ranges.bit_length()))
    )
    return f"""
        WITH slices AS (
            SELECT {select_list}, skipped, least(copies - skipped, {COPIES_PER_SLICE}) AS size
            FROM {counts_sql}
            LATERAL VIEW explode(sequence(0, copies - 1, {COPIES_PER_SLICE})) AS skipped
        ), cut_points AS (
            SELECT min(struct(
                shiftrightunsigned(xxhash64({sort_key}), 1) / size, struct({sort_key}) AS cut
            )).cut AS cut
            FROM slices GROUP BY pmod(hash({sort_key}), {num_ranges - 1})
        ), ranged AS (
            SELECT {sort_key}, size, transform(array(struct({sort_key})), sought -> aggregate(
                array({strides}), 0,
                (passed, step) -> if(get(cuts, passed + step - 1) < sought, passed + step, passed)
            ))[0] AS range_number
            FROM (
                SELECT *, (SELECT sort_array(collect_set(cut)) FROM cut_points) AS cuts FROM slices
            )
        ), range_sizes AS (
            SELECT sort_array(collect_list(struct(range_number, size))).size AS sizes
            FROM (SELECT range_number, sum(size) AS size FROM ranged GROUP BY range_number)
        ), range_starts AS (
            SELECT aggregate(
                array({strides}), array_prepend(sizes, 0),
                (sums, step) -> transform(sums, (own, i) -> own + coalesce(get(sums, i - step), 0))
            ) FROM range_sizes
        ), ends AS (
            SELECT *, get((SELECT * FROM range_starts), range_number) + sum(size) OVER (
                PARTITION BY range_number ORDER BY {sort_key} ROWS UNBOUNDED PRECEDING
            ) AS last_key
            FROM ranged
        )
        SELECT last_key - size + place AS {key_column}, {select_list}
        FROM ends LATERAL VIEW explode(sequence(1, size)) AS place
    """


def _resolve_keys_sql(
    silver: Layer, product: _DimensionSql, customer: _DimensionSql
) -> str:
    """Build ``star.resolve_keys`` as SQL. Sales of hot products are shuffled only by customer."""
    sales_sql = f"(SELECT {_column_aliases_sql(star.SALES_RENAMES)} FROM {silver.full_name(schemas.SALES)})"
    hot_keys_sql = _frequent_keys_sql(sales_sql, product)
    non_hot_sales_sql = f"""(
        SELECT /*+ BROADCAST(popular) */ lines.*
        FROM {sales_sql} AS lines LEFT JOIN {hot_keys_sql} AS popular ON {product.match} = popular.value
        WHERE popular.value IS NULL
    )"""
    sales_with_products_sql = f"""(
        WITH frequent AS (
            SELECT /*+ BROADCAST(popular) */ held.*
            FROM {_dimension_lookup_sql(product)} AS held JOIN {hot_keys_sql} AS popular ON held.value = popular.value
        )
        SELECT /*+ BROADCAST(frequent) */ lines.*, frequent.* EXCEPT (value)
        FROM {sales_sql} AS lines JOIN frequent ON {product.match} = frequent.value
        UNION ALL {_salted_join(silver.spark, non_hot_sales_sql, product)}
    )"""
    return _salted_join(silver.spark, sales_with_products_sql, customer)


def _dimension_lookup_sql(dimension: _DimensionSql) -> str:
    """Build a lookup of non-null natural keys (``value``) to surrogate keys and attributes."""
    name = dimension.name
    join_key = dimension.match
    columns = ", ".join(dimension.columns)
    return f"""(
        SELECT {join_key} AS value, {name}_key, struct({columns}) AS {name}
        FROM ({dimension.numbered}) WHERE {join_key} IS NOT NULL
    )"""


def _key_sizes_sql(dimension: _DimensionSql) -> str:
    """Build SQL for the dimension row count and estimated size in bytes per natural key."""
    column_list = ", ".join([dimension.match, *dimension.columns])
    return f"""(
        SELECT {dimension.match} AS value, sum(copies) AS matches,
            sum(copies * (octet_length(concat_ws('', {column_list})) + {ROW_BYTES})) AS bytes
        FROM {dimension.counted} GROUP BY value
    )"""


def _frequent_keys_sql(sales_sql: str, dimension: _DimensionSql) -> str:
    """Build SQL for the ``joins.hot_key_rows`` keys frequent enough to broadcast on every read."""
    return f"""(
        WITH uses AS (
            SELECT {dimension.match} AS value, count(*) AS lines FROM {sales_sql}
            GROUP BY value HAVING lines >= {MIN_FREQUENT_LINES}
        )
        SELECT /*+ MERGE(sizes) */ uses.value
        FROM uses JOIN {_key_sizes_sql(dimension)} AS sizes ON uses.value <=> sizes.value
        WHERE matches <= {MAX_FREQUENT_MATCHES}
            AND bytes <= try_divide(lines, (SELECT count(*) FROM {sales_sql})) * {FREQUENT_BYTES}
    )"""


def _salted_join(spark: SparkSession, sales_sql: str, dimension: _DimensionSql) -> str:
    """Build the SQL equivalent of ``joins.enrich`` with a salted lookup."""
    max_keys, num_maps = salted_key_limits(spark)
    join_key = dimension.match
    surrogate_key = f"{dimension.name}_key"

    def build_map_index_sql(value: str) -> str:
        return f"pmod(hash(string({value})), {num_maps})"

    skewed_keys_sql = f"""(
        SELECT value, least(matches DIV {ROWS_PER_PART}, {MAX_SALT_BUCKETS}) AS parts
        FROM {_key_sizes_sql(dimension)} WHERE matches DIV {ROWS_PER_PART} > 1
        ORDER BY value IS NULL, matches DESC, value LIMIT {max_keys}
    )"""
    # Filter nulls after the limit; otherwise pushdown to the scan would prevent shuffle reuse.
    bucket_maps_sql = f"""(
        SELECT transform(sequence(0, {num_maps - 1}), number -> map_from_entries(
            filter(entries, entry -> {build_map_index_sql("entry.value")} = number)
        ))
        FROM (
            SELECT collect_list(struct(value, parts)) AS entries
            FROM {skewed_keys_sql} WHERE value IS NOT NULL
        )
    )"""

    def build_bucket_count_sql(value: str) -> str:
        return f"try_element_at(get({bucket_maps_sql}, {build_map_index_sql(value)}), {value})"

    return f"""(
        WITH sent AS (
            SELECT * EXCEPT (parts), explode_outer(sequence(0, parts - 1)) AS part
            FROM (SELECT *, {join_key} AS value, {build_bucket_count_sql(join_key)} AS parts FROM {sales_sql})
        ), held AS (
            SELECT *, pmod(xxhash64({surrogate_key}), {build_bucket_count_sql("value")}) AS part FROM {_dimension_lookup_sql(dimension)}
        )
        SELECT sent.* EXCEPT (value, part), held.* EXCEPT (value, part)
        FROM sent LEFT JOIN held ON sent.value <=> held.value AND sent.part <=> held.part
        WHERE sent.part IS NULL OR {surrogate_key} IS NOT NULL
    )"""


def _column_aliases_sql(aliases: Mapping[str, str]) -> str:
    return ", ".join(f"{expr} AS {alias}" for expr, alias in aliases.items())


def _key(column: str) -> str:
    return f"upper(rtrim({column}))"
