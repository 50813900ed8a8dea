WITH RECURSIVE numbers AS (
    SELECT DISTINCT cst_id AS id, nullif(upper(rtrim(cst_key, ' ')), '') AS number
    FROM crm_cust_info
    WHERE cst_id IS NOT NULL
), reachable(customer_id, other) AS (
    SELECT id, id FROM numbers
    UNION
    SELECT customer_id, b.id
    FROM reachable JOIN numbers a ON a.id = other JOIN numbers b USING (number)
)
SELECT customer_id, min(other) AS group_id, count(*) AS group_size FROM reachable GROUP BY ALL
