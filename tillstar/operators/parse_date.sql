-- Parsed sale dates and date errors.
{judged_feed}
SELECT source_file, row_idx, d AS order_date, CASE WHEN d IS NULL THEN 'invalid_date' END AS error
FROM judged WHERE sale_date IS NOT NULL
