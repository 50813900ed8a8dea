-- uses: silver_products
SELECT p.* EXCLUDE (dwh_create_date), cat, subcat, maintenance
FROM silver_products p
LEFT JOIN erp_px_cat_g1v2 ON upper(rtrim(id, ' ')) = upper(rtrim(cat_id, ' '))
