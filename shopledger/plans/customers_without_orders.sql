-- Customers with no order of any status.
SELECT DISTINCT c.id,
       c.first_name || ' ' || coalesce(c.middle_name || ' ', '') || c.last_name AS name,
       coalesce(c.city, 'Unbekannt') AS city
FROM shop_customers c
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.customer_id = c.id)
