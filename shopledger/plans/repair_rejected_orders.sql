-- Rows of rejected drops after repair: loaded ones typed and numbered after the loaded orders, the others with their rules.
WITH b AS (SELECT DISTINCT * FROM order_batch),
judged AS (
  SELECT b.*, regexp_full_match(trim(customer_id), '[0-9]+') AS is_id,
         CASE WHEN regexp_full_match(trim(customer_id), '[0-9]+') THEN try_cast(trim(customer_id) AS BIGINT) END AS cid,
         CASE WHEN regexp_full_match(trim(amount), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN try_cast(trim(amount) AS DECIMAL(38,2)) END AS d,
         CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND substr(order_date, 1, 4) <> '0000'
              THEN try_strptime(order_date, '%Y-%m-%d')::DATE END AS day
  FROM b),
failed AS (
  SELECT DISTINCT batch_id FROM judged
  WHERE cid IS NULL OR cid NOT IN (SELECT id FROM shop_customers) OR d IS NULL OR d < 0 OR d > 99999999.99
     OR status IS NULL OR status NOT IN ('pending', 'shipped', 'arrived', 'cancelled') OR day IS NULL),
t AS (
  SELECT seq, batch_id, trim(customer_id) AS customer_id, trim(amount) AS amount, lower(trim(status)) AS status,
         trim(order_date) AS order_date
  FROM b WHERE batch_id IN (SELECT batch_id FROM failed)),
r AS (
  SELECT seq, batch_id, customer_id, status,
         CASE WHEN regexp_full_match(amount, '[+-]?([0-9]+|[0-9]{1,3}(\.[0-9]{3})+),[0-9]+')
              THEN replace(replace(amount, '.', ''), ',', '.') ELSE amount END AS amount,
         CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}')
              THEN split_part(order_date, '.', 3) || '-' || lpad(split_part(order_date, '.', 2), 2, '0') || '-'
                   || lpad(split_part(order_date, '.', 1), 2, '0') ELSE order_date END AS order_date
  FROM t),
p AS (
  SELECT r.*, regexp_full_match(customer_id, '[0-9]+') AS is_id,
         CASE WHEN regexp_full_match(customer_id, '[0-9]+') THEN try_cast(customer_id AS BIGINT) END AS cid,
         CASE WHEN regexp_full_match(amount, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN try_cast(amount AS DECIMAL(38,2)) END AS d,
         CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND substr(order_date, 1, 4) <> '0000'
              THEN try_strptime(order_date, '%Y-%m-%d')::DATE END AS day
  FROM r),
q AS (
  SELECT p.*, list_sort(list_filter([
    CASE WHEN amount IS NOT NULL AND (d IS NULL OR d < 0 OR d > 99999999.99) THEN 'amount' END,
    CASE WHEN order_date IS NOT NULL AND day IS NULL THEN 'date' END,
    CASE WHEN coalesce(is_id, false) AND NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.id = p.cid) THEN 'foreign_key' END,
    CASE WHEN customer_id IS NULL OR amount IS NULL OR status IS NULL OR order_date IS NULL THEN 'not_null' END,
    CASE WHEN status IS NOT NULL AND status NOT IN ('pending', 'shipped', 'arrived', 'cancelled') THEN 'status' END,
    CASE WHEN customer_id IS NOT NULL AND NOT is_id THEN 'type' END], lambda x: x IS NOT NULL)) AS rules
  FROM p),
high AS (
  SELECT (SELECT max(id) FROM shop_orders) + (SELECT count(*) FROM b WHERE batch_id NOT IN (SELECT batch_id FROM failed)) AS id)
SELECT seq, batch_id, CASE WHEN rules = [] THEN (SELECT id FROM high) + row_number() OVER (PARTITION BY rules = [] ORDER BY batch_id, seq) END AS id,
       CASE WHEN rules = [] THEN cid END AS customer_id, CASE WHEN rules = [] THEN CAST(d AS DECIMAL(10,2)) END AS amount,
       CASE WHEN rules = [] THEN status END AS status, CASE WHEN rules = [] THEN day END AS order_date, rules
FROM q
