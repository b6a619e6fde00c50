-- Customers whose last order is more than three times their median interval ago on 2026-02-01.
WITH o AS (SELECT DISTINCT * FROM shop_orders WHERE order_date <= DATE '2026-02-01'),
g AS (
  SELECT customer_id, order_date,
         order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date, id) AS days
  FROM o WHERE customer_id IN (SELECT id FROM shop_customers))
SELECT customer_id, max(order_date) AS last_order, CAST(quantile_cont(days, 0.5) AS DOUBLE) AS median_days,
       CAST(DATE '2026-02-01' - max(order_date) AS INTEGER) AS days_since
FROM g GROUP BY customer_id
HAVING DATE '2026-02-01' - max(order_date) > 3 * quantile_cont(days, 0.5)
