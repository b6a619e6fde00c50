-- Completed orders (status neither pending nor cancelled) and their revenue per city label.
WITH c AS (SELECT DISTINCT * FROM shop_customers),
     o AS (SELECT DISTINCT * FROM shop_orders)
SELECT coalesce(c.city, 'Unbekannt') AS city,
       CAST(count(o.id) AS BIGINT) AS city_orders,
       CAST(coalesce(sum(o.amount), 0) AS DECIMAL(20,2)) AS city_revenue
FROM c LEFT JOIN o ON o.customer_id = c.id AND o.status NOT IN ('pending', 'cancelled')
GROUP BY 1
ORDER BY city_revenue DESC, city
