-- Per daily drop of customers and raw orders: rows, bad rows, and whether it loads.
WITH ob AS (SELECT DISTINCT * FROM order_batch),
op AS (
  SELECT ob.*,
         regexp_full_match(trim(customer_id), '[0-9]+') AS is_id,
         CASE WHEN regexp_full_match(trim(amount), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN try_cast(trim(amount) AS DECIMAL(38,2)) END AS d,
         regexp_full_match(order_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
           AND substr(order_date, 1, 4) <> '0000'
           AND try_strptime(order_date, '%Y-%m-%d') IS NOT NULL AS date_ok
  FROM ob),
obad AS (
  SELECT batch_id, seq,
    customer_id IS NULL OR amount IS NULL OR status IS NULL OR order_date IS NULL
    OR NOT is_id
    OR NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.id = try_cast(trim(op.customer_id) AS BIGINT))
    OR d IS NULL OR d < 0 OR d > 99999999.99
    OR status NOT IN ('pending', 'shipped', 'arrived', 'cancelled')
    OR NOT coalesce(date_ok, false) AS bad
  FROM op),
cb AS (SELECT DISTINCT * FROM customer_batch),
cbad AS (
  SELECT batch_id, seq,
    first_name IS NULL OR last_name IS NULL
    OR coalesce(length(rtrim(first_name, ' ')) > 50, false) OR coalesce(length(rtrim(middle_name, ' ')) > 50, false)
    OR coalesce(length(rtrim(last_name, ' ')) > 50, false) OR coalesce(length(rtrim(city, ' ')) > 50, false) AS bad
  FROM cb)
SELECT feed, batch_id, count(*) AS rows, count(*) FILTER (WHERE bad) AS bad_rows,
       count(*) FILTER (WHERE bad) = 0 AS accepted
FROM (SELECT 'customer_batch' AS feed, * FROM cbad UNION ALL SELECT 'order_batch', * FROM obad)
GROUP BY feed, batch_id
