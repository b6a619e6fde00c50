-- Revenue of orders dated from 2025-12-01 to 2026-01-25, both days included.
SELECT CAST(coalesce(sum(amount), 0) AS DECIMAL(20,2)) AS dates_revenue
FROM (SELECT DISTINCT * FROM shop_orders)
WHERE order_date BETWEEN DATE '2025-12-01' AND DATE '2026-01-25'
