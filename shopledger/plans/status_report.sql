-- Revenue and order count per status label that occurs.
SELECT status,
       CAST(sum(amount) AS DECIMAL(20,2)) AS status_revenue,
       CAST(count(*) AS BIGINT) AS status_orders
FROM (SELECT DISTINCT * FROM shop_orders)
GROUP BY status
ORDER BY status_revenue DESC, status
