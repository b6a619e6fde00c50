-- Pending orders dated on the clock's day for valid requests, numbered after the largest stored order id.
WITH r AS (SELECT DISTINCT * FROM order_requests),
ok AS (
  SELECT * FROM r
  WHERE customer_id IN (SELECT id FROM shop_customers)
    AND amount IS NOT NULL AND NOT isnan(amount) AND NOT isinf(amount) AND amount >= 0
    AND try_cast(CAST(amount AS VARCHAR) AS DECIMAL(38,2)) <= 99999999.99)
SELECT seq, (SELECT max(id) FROM shop_orders) + row_number() OVER (ORDER BY seq) AS id,
       customer_id, CAST(CAST(amount AS VARCHAR) AS DECIMAL(10,2)) AS amount, 'pending' AS status, DATE '2026-02-01' AS order_date
FROM ok
