-- Seven rule counts over the stored tables.
WITH c AS (SELECT DISTINCT * FROM shop_customers), o AS (SELECT DISTINCT * FROM shop_orders)
SELECT 'shop_customers' AS table_name, 'repeated_id' AS rule,
       (SELECT count(*) FROM (SELECT id FROM shop_customers GROUP BY id HAVING count(*) > 1)) AS rows
UNION ALL SELECT 'shop_customers', 'not_null', (SELECT count(*) FROM c WHERE first_name IS NULL OR last_name IS NULL)
UNION ALL SELECT 'shop_customers', 'length', (SELECT count(*) FROM c WHERE
    length(rtrim(first_name, ' ')) > 50 OR length(rtrim(middle_name, ' ')) > 50
    OR length(rtrim(last_name, ' ')) > 50 OR length(rtrim(city, ' ')) > 50)
UNION ALL SELECT 'shop_orders', 'repeated_id',
       (SELECT count(*) FROM (SELECT id FROM shop_orders GROUP BY id HAVING count(*) > 1))
UNION ALL SELECT 'shop_orders', 'orphan',
       (SELECT count(*) FROM o WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.id = o.customer_id))
UNION ALL SELECT 'shop_orders', 'status',
       (SELECT count(*) FROM o WHERE status NOT IN ('pending', 'shipped', 'arrived', 'cancelled'))
UNION ALL SELECT 'shop_orders', 'amount', (SELECT count(*) FROM o WHERE amount < 0)
