-- Distinct orders with the first day of their order month.
SELECT DISTINCT id, customer_id, amount, status, order_date, CAST(date_trunc('month', order_date) AS DATE) AS order_month
FROM shop_orders
