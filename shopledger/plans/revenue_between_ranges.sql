-- Revenue per stored date range; invalid texts or reversed ranges are flagged.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
     parsed AS (
       SELECT range_id,
              CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                        AND substr(start_date, 1, 4) <> '0000'
                   THEN try_strptime(start_date, '%Y-%m-%d')::DATE END AS s,
              CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                        AND substr(end_date, 1, 4) <> '0000'
                   THEN try_strptime(end_date, '%Y-%m-%d')::DATE END AS e
       FROM revenue_ranges),
     r AS (
       SELECT range_id, coalesce(s IS NOT NULL AND e IS NOT NULL AND s <= e, false) AS valid, s, e
       FROM parsed)
SELECT r.range_id, r.valid,
       CASE WHEN r.valid THEN r.s END AS start_day,
       CASE WHEN r.valid THEN r.e END AS end_day,
       CASE WHEN r.valid THEN
         CAST(coalesce((SELECT sum(amount) FROM o WHERE o.order_date BETWEEN r.s AND r.e), 0)
              AS DECIMAL(20,2)) END AS dates_revenue
FROM r
