-- Order count and revenue per city label and status, orders of known customers only.
WITH c AS (SELECT DISTINCT * FROM shop_customers),
     o AS (SELECT DISTINCT * FROM shop_orders)
SELECT coalesce(c.city, 'Unbekannt') AS city, o.status,
       CAST(count(*) AS BIGINT) AS orders, CAST(sum(o.amount) AS DECIMAL(20,2)) AS revenue
FROM o JOIN c ON o.customer_id = c.id
GROUP BY 1, 2
