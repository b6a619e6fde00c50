-- Incoming orders naming a customer id that is not in the customer table.
SELECT DISTINCT feed, seq, customer_id FROM (
  SELECT 'order_batch' AS feed, seq, try_cast(trim(customer_id) AS BIGINT) AS customer_id
  FROM order_batch WHERE regexp_full_match(trim(customer_id), '[0-9]+')
  UNION ALL
  SELECT 'order_requests', seq, customer_id FROM order_requests WHERE customer_id IS NOT NULL) i
WHERE NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.id = i.customer_id)
