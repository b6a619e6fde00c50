-- Report name and city label pairs held by two or more distinct customers.
WITH c AS (SELECT DISTINCT * FROM shop_customers)
SELECT first_name || ' ' || coalesce(middle_name || ' ', '') || last_name AS name,
       coalesce(city, 'Unbekannt') AS city, count(*) AS customers
FROM c GROUP BY 1, 2 HAVING count(*) > 1
