-- Each added order's new id with the customer's display name (parts that are NULL or empty left out).
WITH r AS (SELECT DISTINCT * FROM order_requests),
c AS (SELECT DISTINCT * FROM shop_customers),
ok AS (
  SELECT * FROM r
  WHERE customer_id IN (SELECT id FROM c)
    AND amount IS NOT NULL AND NOT isnan(amount) AND NOT isinf(amount) AND amount >= 0
    AND try_cast(CAST(amount AS VARCHAR) AS DECIMAL(38,2)) <= 99999999.99)
SELECT ok.seq, (SELECT max(id) FROM shop_orders) + row_number() OVER (ORDER BY ok.seq) AS order_id,
       concat_ws(' ', nullif(c.first_name, ''), nullif(c.middle_name, ''), nullif(c.last_name, '')) AS display_name
FROM ok JOIN c ON c.id = ok.customer_id
