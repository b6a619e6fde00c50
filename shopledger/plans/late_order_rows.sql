-- Raw orders received more than 7 days after a valid order date.
WITH b AS (SELECT DISTINCT seq, batch_id, received_at, order_date FROM order_batch),
p AS (
  SELECT seq, batch_id, received_at,
         CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                   AND substr(order_date, 1, 4) <> '0000'
              THEN try_strptime(order_date, '%Y-%m-%d')::DATE END AS d
  FROM b)
SELECT seq, batch_id, d AS order_date, received_at, CAST(CAST(received_at AS DATE) - d AS INTEGER) AS days_late
FROM p WHERE d IS NOT NULL AND CAST(received_at AS DATE) - d > 7
