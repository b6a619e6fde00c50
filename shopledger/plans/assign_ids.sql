-- Every distinct customer request numbered after the largest stored customer id, in seq order.
SELECT seq, (SELECT max(id) FROM shop_customers) + row_number() OVER (ORDER BY seq) AS id
FROM (SELECT DISTINCT seq FROM customer_batch)
