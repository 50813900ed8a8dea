-- uses: strip_prefix, erp_genders
SELECT cid, if(bdate <= DATE '2025-01-01', bdate, NULL) AS bdate, coalesce(label, 'n/a') AS gen,
    TIMESTAMP '2025-01-01' AS dwh_create_date
FROM strip_prefix p
LEFT JOIN erp_genders ON code = upper(trim(p.gen, ' '))
