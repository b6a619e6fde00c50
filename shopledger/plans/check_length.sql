-- Name and city texts over 50 code points: 'reject' if still too long without trailing spaces, else 'cut'.
WITH t AS (
  SELECT DISTINCT 'customer_batch' AS feed, seq, first_name, middle_name, last_name, city FROM customer_batch
  UNION ALL
  SELECT DISTINCT 'signup_batch', seq, first_name, middle_name, last_name, city FROM signup_batch),
v AS (
  SELECT feed, seq, 'first_name' AS column_name, first_name AS s FROM t
  UNION ALL SELECT feed, seq, 'middle_name', middle_name FROM t
  UNION ALL SELECT feed, seq, 'last_name', last_name FROM t
  UNION ALL SELECT feed, seq, 'city', city FROM t)
SELECT feed, seq, column_name, CASE WHEN length(rtrim(s, ' ')) > 50 THEN 'reject' ELSE 'cut' END AS outcome
FROM v WHERE length(s) > 50
