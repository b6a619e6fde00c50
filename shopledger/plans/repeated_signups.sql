-- Groups of distinct sign-ups with identical content (NULL equals NULL, NaN equals NaN).
WITH s AS (SELECT DISTINCT seq, first_name, middle_name, last_name, city, amount FROM signup_batch)
SELECT min(seq) AS first_seq, count(*) AS signups
FROM s GROUP BY first_name, middle_name, last_name, city, amount
HAVING count(*) > 1
