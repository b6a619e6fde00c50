-- Ids on two or more rows of a stored table, identical copies included.
SELECT 'shop_customers' AS table_name, id, count(*) AS rows FROM shop_customers GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'shop_orders', id, count(*) FROM shop_orders GROUP BY id HAVING count(*) > 1
