-- Median days between consecutive orders per customer (orders of any status, two or more orders).
WITH o AS (SELECT DISTINCT * FROM shop_orders),
g AS (
  SELECT customer_id,
         order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date, id) AS days
  FROM o)
SELECT customer_id, CAST(count(*) + 1 AS BIGINT) AS orders, CAST(quantile_cont(days, 0.5) AS DOUBLE) AS median_days
FROM g WHERE days IS NOT NULL
GROUP BY customer_id
