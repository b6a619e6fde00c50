-- Customer revenue over the stored orders plus the orders accepted from requests.
WITH c AS (SELECT DISTINCT * FROM shop_customers),
o AS (SELECT DISTINCT id, customer_id, amount FROM shop_orders),
r AS (SELECT DISTINCT * FROM order_requests),
ok AS (
  SELECT * FROM r
  WHERE customer_id IN (SELECT id FROM c)
    AND amount IS NOT NULL AND NOT isnan(amount) AND NOT isinf(amount) AND amount >= 0
    AND try_cast(CAST(amount AS VARCHAR) AS DECIMAL(38,2)) <= 99999999.99),
allo AS (
  SELECT customer_id, amount FROM o
  UNION ALL SELECT customer_id, CAST(CAST(amount AS VARCHAR) AS DECIMAL(10,2)) FROM ok)
SELECT c.id,
       c.first_name || ' ' || coalesce(c.middle_name || ' ', '') || c.last_name AS name,
       coalesce(c.city, 'Unbekannt') AS city,
       CAST(count(a.amount) AS BIGINT) AS orders,
       CAST(coalesce(sum(a.amount), 0) AS DECIMAL(20,2)) AS revenue
FROM c LEFT JOIN allo a ON a.customer_id = c.id
GROUP BY c.id, c.first_name, c.middle_name, c.last_name, c.city
