-- Orders of known customers with one of the four labels, renumbered from 1 with customers renumbered too.
WITH c AS (SELECT DISTINCT * FROM shop_customers),
cn AS (SELECT id AS old_id, row_number() OVER (ORDER BY id) AS new_id FROM c),
o AS (SELECT DISTINCT * FROM shop_orders
      WHERE customer_id IN (SELECT id FROM c) AND status IN ('pending', 'shipped', 'arrived', 'cancelled')),
bad AS (
  SELECT 1 FROM c WHERE first_name IS NULL OR last_name IS NULL
     OR coalesce(length(rtrim(first_name, ' ')) > 50, false) OR coalesce(length(rtrim(middle_name, ' ')) > 50, false)
     OR coalesce(length(rtrim(last_name, ' ')) > 50, false) OR coalesce(length(rtrim(city, ' ')) > 50, false)
  UNION ALL SELECT 1 FROM o WHERE amount < 0 OR amount > 99999999.99)
SELECT row_number() OVER (ORDER BY o.id) AS id, cn.new_id AS customer_id, o.amount, o.status, o.order_date
FROM o JOIN cn ON cn.old_id = o.customer_id
WHERE NOT EXISTS (SELECT 1 FROM bad)
