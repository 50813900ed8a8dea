-- uses: raw_values
SELECT table_name, column_name, raw_value,
    CASE WHEN raw_value NOT LIKE '% ' THEN 'leading' WHEN raw_value NOT LIKE ' %' THEN 'trailing'
        ELSE 'both' END AS side
FROM raw_values
WHERE column_name IN ('cst_firstname', 'prd_nm') AND raw_value <> trim(raw_value, ' ')
