-- Ordering customers, orders and revenue per customer sign-up month and order month.
WITH c AS (SELECT DISTINCT * FROM shop_customers), o AS (SELECT DISTINCT * FROM shop_orders)
SELECT CAST(date_trunc('month', CAST(c.created_at AS DATE)) AS DATE) AS cohort_month,
       CAST(date_trunc('month', o.order_date) AS DATE) AS order_month,
       CAST(count(DISTINCT c.id) AS BIGINT) AS customers, CAST(count(*) AS BIGINT) AS orders,
       CAST(sum(o.amount) AS DECIMAL(20,2)) AS revenue
FROM o JOIN c ON c.id = o.customer_id
GROUP BY 1, 2
