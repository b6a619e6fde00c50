-- Every stored customer row, copies included.
SELECT id, first_name, middle_name, last_name, city, created_at FROM shop_customers
