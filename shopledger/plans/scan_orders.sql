-- Every stored order row, copies included.
SELECT id, customer_id, amount, status, order_date FROM shop_orders
