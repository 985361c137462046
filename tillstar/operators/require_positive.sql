-- Rows whose price or truncated quantity is not above zero.
{judged_feed}
SELECT source_file, row_idx, 'negative_value' AS error
FROM judged
WHERE price_num IS NOT NULL AND qty_num IS NOT NULL AND qty_num > -2147483649 AND qty_num < 2147483648
  AND NOT (price_num > 0 AND NOT isnan(price_num) AND trunc(qty_num) > 0)
