-- Raw order dates that are not valid year-month-day calendar dates.
SELECT DISTINCT seq, order_date FROM order_batch
WHERE order_date IS NOT NULL
  AND NOT (regexp_full_match(order_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
           AND substr(order_date, 1, 4) <> '0000'
           AND try_strptime(order_date, '%Y-%m-%d') IS NOT NULL)
