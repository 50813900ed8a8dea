-- uses: silver_customers, silver_products, silver_sales
-- uses: silver_demographics, silver_locations, silver_categories
WITH tagged AS (
    SELECT 'crm_cust_info' AS tab, typeof(COLUMNS(*)) || ':' || COLUMNS(*) AS '\0'
    FROM silver_customers
    UNION ALL BY NAME
    SELECT 'crm_prd_info' AS tab, typeof(COLUMNS(*)) || ':' || COLUMNS(*) AS '\0'
    FROM silver_products
    UNION ALL BY NAME
    SELECT 'crm_sales_details' AS tab, typeof(COLUMNS(*)) || ':' || COLUMNS(*) AS '\0'
    FROM silver_sales
    UNION ALL BY NAME
    SELECT 'erp_cust_az12' AS tab, typeof(COLUMNS(*)) || ':' || COLUMNS(*) AS '\0'
    FROM silver_demographics
    UNION ALL BY NAME
    SELECT 'erp_loc_a101' AS tab, typeof(COLUMNS(*)) || ':' || COLUMNS(*) AS '\0'
    FROM silver_locations
    UNION ALL BY NAME
    SELECT 'erp_px_cat_g1v2' AS tab, typeof(COLUMNS(*)) || ':' || COLUMNS(*) AS '\0'
    FROM silver_categories
), held AS (
    SELECT tab, col, upper(rtrim(regexp_replace(cell, '^INTEGER', 'BIGINT'), ' ')) AS compared,
        count(*) AS n
    FROM tagged UNPIVOT (cell FOR col IN (COLUMNS(* EXCLUDE (tab))))
    WHERE regexp_matches(cell, '^(VARCHAR|INTEGER|BIGINT):')
    GROUP BY ALL
), described AS (
    SELECT *, count(*) OVER own AS different, max(n) OVER own = 1 AS is_unique
    FROM held
    WINDOW own AS (PARTITION BY tab, col)
)
SELECT a.tab AS from_table, a.col AS from_column, b.tab AS to_table, b.col AS to_column,
    a.different AS from_values, b.different AS to_values, count(*) AS shared_values,
    sum(a.n)::BIGINT AS matched_rows, b.is_unique AS to_unique
FROM described a JOIN described b ON a.compared = b.compared AND a.tab <> b.tab
GROUP BY ALL
