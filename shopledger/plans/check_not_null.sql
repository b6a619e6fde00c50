-- Missing required values in the four landing feeds.
SELECT DISTINCT feed, seq, column_name FROM (
  SELECT 'customer_batch' AS feed, seq, 'first_name' AS column_name FROM customer_batch WHERE first_name IS NULL
  UNION ALL SELECT 'customer_batch', seq, 'last_name' FROM customer_batch WHERE last_name IS NULL
  UNION ALL SELECT 'order_batch', seq, 'customer_id' FROM order_batch WHERE customer_id IS NULL
  UNION ALL SELECT 'order_batch', seq, 'amount' FROM order_batch WHERE amount IS NULL
  UNION ALL SELECT 'order_batch', seq, 'status' FROM order_batch WHERE status IS NULL
  UNION ALL SELECT 'order_batch', seq, 'order_date' FROM order_batch WHERE order_date IS NULL
  UNION ALL SELECT 'order_requests', seq, 'customer_id' FROM order_requests WHERE customer_id IS NULL
  UNION ALL SELECT 'order_requests', seq, 'amount' FROM order_requests WHERE amount IS NULL
  UNION ALL SELECT 'signup_batch', seq, 'first_name' FROM signup_batch WHERE first_name IS NULL
  UNION ALL SELECT 'signup_batch', seq, 'last_name' FROM signup_batch WHERE last_name IS NULL
  UNION ALL SELECT 'signup_batch', seq, 'amount' FROM signup_batch WHERE amount IS NULL)
