-- Stored orders whose customer is not in the customer table.
SELECT DISTINCT o.id, o.customer_id, o.amount, o.status, o.order_date
FROM shop_orders o
WHERE NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.id = o.customer_id)
