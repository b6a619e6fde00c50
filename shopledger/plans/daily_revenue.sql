-- Order count and revenue per order date.
SELECT order_date, CAST(count(*) AS BIGINT) AS orders, CAST(sum(amount) AS DECIMAL(20,2)) AS revenue
FROM (SELECT DISTINCT * FROM shop_orders)
GROUP BY order_date
