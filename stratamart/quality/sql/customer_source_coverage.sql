-- uses: silver_customers, silver_demographics, silver_locations
SELECT upper(rtrim(cid, ' ')) AS customer_number, count(*) FILTER (origin = 'crm') AS crm_rows,
    count(*) FILTER (origin = 'demographics') AS demographics_rows,
    count(*) FILTER (origin = 'locations') AS location_rows
FROM (
    SELECT cst_key, 'crm' FROM silver_customers
    UNION ALL SELECT cid, 'demographics' FROM silver_demographics
    UNION ALL SELECT cid, 'locations' FROM silver_locations
) numbers(cid, origin)
WHERE cid IS NOT NULL
GROUP BY customer_number
HAVING [crm_rows, demographics_rows, location_rows] <> [1, 1, 1]
