-- Order requests with status 'pending' and the clock's day filled in.
SELECT DISTINCT seq, customer_id, amount, 'pending' AS status, DATE '2026-02-01' AS order_date
FROM order_requests
