-- Customers by revenue, with the revenue of those before them and their class.
WITH o AS (SELECT customer_id, sum(amount) AS revenue FROM (SELECT DISTINCT * FROM shop_orders) GROUP BY customer_id),
r AS (SELECT id, CAST(coalesce(revenue, 0) AS DECIMAL(20,2)) AS revenue
      FROM (SELECT DISTINCT id FROM shop_customers) LEFT JOIN o ON customer_id = id),
p AS (SELECT id, revenue, row_number() OVER w AS position, CAST(sum(revenue) OVER w - revenue AS DECIMAL(20,2)) AS revenue_before,
             sum(revenue) OVER () AS total
      FROM r WINDOW w AS (ORDER BY revenue DESC, id ROWS UNBOUNDED PRECEDING))
SELECT id, revenue, position, revenue_before,
       CASE WHEN revenue <= 0 THEN 'C' WHEN revenue_before * 100 < total * 80 THEN 'A'
            WHEN revenue_before * 100 < total * 95 THEN 'B' ELSE 'C' END AS class
FROM p
