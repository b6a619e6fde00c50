-- Raw orders whose status is not exactly one of the four labels.
SELECT DISTINCT seq, status FROM order_batch
WHERE status IS NOT NULL AND status NOT IN ('pending', 'shipped', 'arrived', 'cancelled')
