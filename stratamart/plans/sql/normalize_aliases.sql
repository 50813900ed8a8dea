SELECT cid, coalesce(standard, trim(l.cntry, ' '), 'n/a') AS cntry
FROM erp_loc_a101 l
LEFT JOIN (
    VALUES ('DE', 'Germany'), ('US', 'United States'), ('USA', 'United States'), ('', 'n/a')
) aliases(spelling, standard) ON spelling = upper(trim(l.cntry, ' '))
