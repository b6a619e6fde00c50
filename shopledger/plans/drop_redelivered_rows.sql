-- Rows, distinct seq values and removed copies per landing feed.
SELECT feed, rows, distinct_rows, rows - distinct_rows AS removed FROM (
  SELECT 'customer_batch' AS feed, count(*) AS rows, count(DISTINCT seq) AS distinct_rows FROM customer_batch
  UNION ALL SELECT 'order_batch', count(*), count(DISTINCT seq) FROM order_batch
  UNION ALL SELECT 'order_requests', count(*), count(DISTINCT seq) FROM order_requests
  UNION ALL SELECT 'signup_batch', count(*), count(DISTINCT seq) FROM signup_batch)
