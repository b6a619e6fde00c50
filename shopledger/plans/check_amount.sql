-- Amounts below zero: raw text after rounding to cents, request and sign-up doubles before rounding.
SELECT DISTINCT feed, seq FROM (
  SELECT 'order_batch' AS feed, seq FROM order_batch
  WHERE regexp_full_match(trim(amount), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND (try_cast(trim(amount) AS DECIMAL(38,2)) < 0
         OR (try_cast(trim(amount) AS DECIMAL(38,2)) IS NULL AND starts_with(trim(amount), '-')))
  UNION ALL SELECT 'order_requests', seq FROM order_requests WHERE amount < 0 AND NOT isnan(amount)
  UNION ALL SELECT 'signup_batch', seq FROM signup_batch WHERE amount < 0 AND NOT isnan(amount))
