-- uses: latest_per_key
SELECT d.*,
    CASE WHEN d.cst_id IS NULL THEN 'null_id'
        WHEN d.cst_create_date IS NOT DISTINCT FROM k.cst_create_date THEN 'tie'
        ELSE 'older' END AS reason,
    k.cst_create_date AS kept_create_date
FROM (FROM crm_cust_info EXCEPT ALL FROM latest_per_key WHERE cst_id IS NOT NULL) d
LEFT JOIN latest_per_key k ON k.cst_id = d.cst_id
