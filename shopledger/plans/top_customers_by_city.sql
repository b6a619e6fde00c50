-- The three highest-revenue customers of every city label, ties by id.
WITH c AS (SELECT DISTINCT * FROM shop_customers), o AS (SELECT DISTINCT * FROM shop_orders),
r AS (
  SELECT c.id, c.first_name || ' ' || coalesce(c.middle_name || ' ', '') || c.last_name AS name,
         coalesce(c.city, 'Unbekannt') AS city, CAST(coalesce(sum(o.amount), 0) AS DECIMAL(20,2)) AS revenue
  FROM c LEFT JOIN o ON o.customer_id = c.id
  GROUP BY c.id, c.first_name, c.middle_name, c.last_name, c.city),
ranked AS (SELECT *, row_number() OVER (PARTITION BY city ORDER BY revenue DESC, id) AS rank FROM r)
SELECT city, CAST(rank AS INTEGER) AS rank, id, name, revenue FROM ranked WHERE rank <= 3
