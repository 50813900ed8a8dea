-- uses: merge_product_versions
SELECT *, TIMESTAMP '2025-02-01' AS dwh_create_date FROM merge_product_versions
