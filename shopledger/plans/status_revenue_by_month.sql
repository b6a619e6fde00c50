-- Order count and revenue per order month and status.
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, status,
       CAST(count(*) AS BIGINT) AS orders, CAST(sum(amount) AS DECIMAL(20,2)) AS revenue
FROM (SELECT DISTINCT * FROM shop_orders)
GROUP BY 1, 2
