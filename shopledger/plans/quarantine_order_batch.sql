-- Every raw order with the sorted names of the rules it breaks.
WITH b AS (SELECT DISTINCT * FROM order_batch),
p AS (
  SELECT b.*,
         regexp_full_match(trim(customer_id), '[0-9]+') AS is_id,
         CASE WHEN regexp_full_match(trim(amount), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN try_cast(trim(amount) AS DECIMAL(38,2)) END AS d,
         regexp_full_match(order_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
           AND substr(order_date, 1, 4) <> '0000'
           AND try_strptime(order_date, '%Y-%m-%d') IS NOT NULL AS date_ok
  FROM b),
r AS (
  SELECT seq, list_sort(list_filter([
    CASE WHEN amount IS NOT NULL AND (d IS NULL OR d < 0 OR d > 99999999.99) THEN 'amount' END,
    CASE WHEN order_date IS NOT NULL AND NOT coalesce(date_ok, false) THEN 'date' END,
    CASE WHEN coalesce(is_id, false) AND NOT EXISTS (
           SELECT 1 FROM shop_customers c WHERE c.id = try_cast(trim(p.customer_id) AS BIGINT)) THEN 'foreign_key' END,
    CASE WHEN customer_id IS NULL OR amount IS NULL OR status IS NULL OR order_date IS NULL THEN 'not_null' END,
    CASE WHEN status IS NOT NULL AND status NOT IN ('pending', 'shipped', 'arrived', 'cancelled') THEN 'status' END,
    CASE WHEN customer_id IS NOT NULL AND NOT is_id THEN 'type' END], lambda x: x IS NOT NULL)) AS rules
  FROM p)
SELECT seq, len(rules) = 0 AS accepted, rules FROM r
