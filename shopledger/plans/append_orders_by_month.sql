-- Distinct stored orders plus the orders accepted from requests, each with its order month.
WITH o AS (SELECT DISTINCT id, customer_id, amount, status, order_date FROM shop_orders),
r AS (SELECT DISTINCT * FROM order_requests),
ok AS (
  SELECT * FROM r
  WHERE customer_id IN (SELECT id FROM shop_customers)
    AND amount IS NOT NULL AND NOT isnan(amount) AND NOT isinf(amount) AND amount >= 0
    AND try_cast(CAST(amount AS VARCHAR) AS DECIMAL(38,2)) <= 99999999.99),
added AS (
  SELECT (SELECT max(id) FROM o) + row_number() OVER (ORDER BY seq) AS id, customer_id,
         CAST(CAST(amount AS VARCHAR) AS DECIMAL(10,2)) AS amount, 'pending' AS status, DATE '2026-02-01' AS order_date
  FROM ok)
SELECT *, CAST(date_trunc('month', order_date) AS DATE) AS order_month FROM (SELECT * FROM o UNION ALL SELECT * FROM added)
