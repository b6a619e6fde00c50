-- Report totals that must agree, with orders of unknown customers shown apart.
WITH c AS (SELECT DISTINCT id FROM shop_customers),
     o AS (SELECT DISTINCT * FROM shop_orders),
     t AS (
       SELECT o.*, o.customer_id IN (SELECT id FROM c) AS known,
              o.status NOT IN ('pending', 'cancelled') AS done
       FROM o),
     s AS (
       SELECT CAST(coalesce(sum(amount) FILTER (WHERE known), 0) AS DECIMAL(20,2)) AS customer_total,
              CAST(coalesce(sum(amount), 0) AS DECIMAL(20,2)) AS status_total,
              CAST(coalesce(sum(amount) FILTER (WHERE NOT known), 0) AS DECIMAL(20,2)) AS orphan_total,
              CAST(coalesce(sum(amount) FILTER (WHERE known AND done), 0) AS DECIMAL(20,2)) AS city_total,
              CAST(coalesce(sum(amount) FILTER (WHERE done), 0) AS DECIMAL(20,2)) AS completed_total,
              CAST(coalesce(sum(amount) FILTER (WHERE done AND NOT known), 0) AS DECIMAL(20,2))
                AS orphan_completed_total
       FROM t)
SELECT *, customer_total + orphan_total = status_total
          AND city_total + orphan_completed_total = completed_total AS balanced
FROM s
