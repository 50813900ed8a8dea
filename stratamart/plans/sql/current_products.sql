-- uses: enrich_from_lookup
SELECT *
FROM (
    SELECT prd_id, prd_key, prd_nm, cat_id, cat, subcat, maintenance, prd_cost, prd_line,
        prd_start_dt
    FROM enrich_from_lookup
    WHERE prd_end_dt IS NULL
) named(
    product_id, product_number, product_name, category_id, category, subcategory, maintenance, cost,
    product_line, start_date
)
