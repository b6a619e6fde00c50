-- Waiting times from the first order to the second, with customers who still wait on 2026-02-01.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
n AS (SELECT customer_id, order_date, row_number() OVER (PARTITION BY customer_id ORDER BY order_date, id) AS place
      FROM o WHERE order_date <= DATE '2026-02-01'),
w AS (SELECT customer_id, count(*) = 2 AS back,
             date_diff('day', min(order_date), CASE WHEN count(*) = 2 THEN max(order_date) ELSE DATE '2026-02-01' END) AS days
      FROM n WHERE place <= 2 GROUP BY customer_id),
c AS (SELECT days, count(*) FILTER (WHERE back) AS ordered, sum(count(*)) OVER (ORDER BY days DESC) AS at_risk FROM w GROUP BY days)
SELECT CAST(days AS INTEGER) AS days, CAST(at_risk AS BIGINT) AS at_risk, ordered,
       product(1 - ordered / at_risk) OVER (ORDER BY days) AS still_waiting
FROM c WHERE ordered > 0
