-- Non-integer customer id text in raw orders; NaN or infinite request and sign-up amounts.
SELECT DISTINCT feed, seq, column_name FROM (
  SELECT 'order_batch' AS feed, seq, 'customer_id' AS column_name FROM order_batch
  WHERE customer_id IS NOT NULL AND NOT regexp_full_match(trim(customer_id), '[0-9]+')
  UNION ALL SELECT 'order_requests', seq, 'amount' FROM order_requests WHERE isnan(amount) OR isinf(amount)
  UNION ALL SELECT 'signup_batch', seq, 'amount' FROM signup_batch WHERE isnan(amount) OR isinf(amount))
