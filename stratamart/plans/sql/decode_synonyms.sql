-- uses: erp_genders
SELECT cid, bdate, coalesce(label, 'n/a') AS gen
FROM erp_cust_az12 p LEFT JOIN erp_genders ON code = upper(trim(p.gen, ' '))
