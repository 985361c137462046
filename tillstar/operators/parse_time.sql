-- Parsed sale times and time errors.
{judged_feed}
SELECT source_file, row_idx, t AS order_time, CASE WHEN t IS NULL THEN 'invalid_time' END AS error
FROM judged WHERE sale_time IS NOT NULL
