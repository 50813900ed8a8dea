SELECT *
FROM crm_prd_info
JOIN erp_px_cat_g1v2 ON upper(rtrim(id, ' ')) = upper(rtrim(translate(prd_key[:5], '-', '_'), ' '))
