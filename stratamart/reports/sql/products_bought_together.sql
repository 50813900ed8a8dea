WITH baskets AS (
    SELECT DISTINCT upper(rtrim(sls_ord_num, ' ')) AS basket,
        upper(rtrim(sls_prd_key, ' ')) AS product
    FROM crm_sales_details
    WHERE basket IS NOT NULL AND product IS NOT NULL
), items AS (
    SELECT *, count(*) OVER (PARTITION BY product) AS holding FROM baskets
)
SELECT a.product AS product_a, b.product AS product_b, count(*) AS pair_orders,
    a.holding AS orders_a,
    b.holding AS orders_b,
    count(*) * (SELECT count(DISTINCT basket) FROM baskets) / (a.holding * b.holding) AS lift
FROM items a JOIN items b ON a.basket = b.basket AND a.product < b.product
GROUP BY a.product, b.product, a.holding, b.holding
HAVING count(*) >= 3
