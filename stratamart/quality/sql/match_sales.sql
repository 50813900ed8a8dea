SELECT *
FROM crm_prd_info
JOIN crm_sales_details ON upper(rtrim(sls_prd_key, ' ')) = upper(rtrim(prd_key[7:], ' '))
