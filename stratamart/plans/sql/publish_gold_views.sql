-- uses: dim_customers, dim_products, fact_sales
WITH counted(view_name, place, row_count, column_name, filled) AS (
    SELECT 'dim_customers', row_number() OVER (), *
    FROM (UNPIVOT (SELECT count(*) AS n, count(COLUMNS(*)) FROM dim_customers) ON * EXCLUDE n)
    UNION ALL
    SELECT 'dim_products', row_number() OVER (), *
    FROM (UNPIVOT (SELECT count(*) AS n, count(COLUMNS(*)) FROM dim_products) ON * EXCLUDE n)
    UNION ALL
    SELECT 'fact_sales', row_number() OVER (), *
    FROM (UNPIVOT (SELECT count(*) AS n, count(COLUMNS(*)) FROM fact_sales) ON * EXCLUDE n)
)
SELECT view_name, column_name, place::INT AS column_position, row_count,
    row_count - filled AS null_count
FROM counted
