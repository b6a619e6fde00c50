-- The customer revenue report without ids, highest revenue first, ties by customer id.
WITH c AS (SELECT DISTINCT * FROM shop_customers),
     o AS (SELECT DISTINCT * FROM shop_orders),
     r AS (
       SELECT c.id,
              c.first_name || ' ' || coalesce(c.middle_name || ' ', '') || c.last_name AS name,
              coalesce(c.city, 'Unbekannt') AS city,
              CAST(count(o.id) AS BIGINT) AS orders,
              CAST(coalesce(sum(o.amount), 0) AS DECIMAL(20,2)) AS revenue
       FROM c LEFT JOIN o ON o.customer_id = c.id
       GROUP BY c.id, c.first_name, c.middle_name, c.last_name, c.city)
SELECT name, city, orders, revenue FROM r ORDER BY revenue DESC, id
