-- uses: customer_identity_groups, similar_customers, dim_customers, silver_sales
WITH RECURSIVE links(a, b) AS (
    SELECT customer_id, group_id FROM customer_identity_groups
    UNION
    SELECT customer_id_a, customer_id_b FROM similar_customers
), either_way(a, b) AS MATERIALIZED (
    SELECT a, b FROM links UNION SELECT b, a FROM links
), reached(customer_id, other) AS (
    SELECT customer_id, customer_id FROM customer_identity_groups
    UNION
    SELECT customer_id, b FROM reached JOIN either_way ON a = other
), id_map AS (
    SELECT customer_id, min(other) AS master_id FROM reached GROUP BY ALL
), described AS (
    SELECT master_id, count(DISTINCT customer_id) AS accounts,
        any_value(
            nullif(nullif(COLUMNS('first_name|last_name|country|marital_status|gender'), ''), 'n/a')
            ORDER BY create_date DESC NULLS LAST, customer_key
        ),
        any_value(birthdate ORDER BY create_date DESC NULLS LAST, customer_key)
    FROM dim_customers JOIN id_map USING (customer_id)
    GROUP BY master_id
), sold AS (
    SELECT master_id, count(sls_cust_id) AS line_count,
        coalesce(sum(sls_sales), 0)::BIGINT AS sales_amount
    FROM id_map LEFT JOIN silver_sales ON sls_cust_id = customer_id
    GROUP BY master_id
)
SELECT *
FROM described d(
    master_id, accounts, first_name, last_name, country, marital_status, gender, birthdate
)
JOIN sold USING (master_id)
