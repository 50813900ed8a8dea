-- Raw and cleaned values of all lines. Those of the full extract have no extract_date.
SELECT *,
    try_strptime(regexp_extract(COLUMNS('sls_(.*)_dt')::VARCHAR, '^\d{8}$'), '%Y%m%d')::DATE
        AS '\1_day',
    sls_quantity::BIGINT * abs(sls_price::BIGINT) AS expected,
    if(coalesce(sls_sales, 0) <= 0 OR sls_sales <> expected, expected, sls_sales) AS amount,
    if(sls_price > 0, sls_price, sls_sales::BIGINT // nullif(sls_quantity, 0)) AS price
FROM (FROM crm_sales_details UNION ALL BY NAME FROM crm_sales_delta)
