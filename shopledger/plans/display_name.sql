-- Display name per customer: parts that are NULL or empty left out, single spaces between.
SELECT DISTINCT id, concat_ws(' ', nullif(first_name, ''), nullif(middle_name, ''), nullif(last_name, '')) AS display_name
FROM shop_customers
