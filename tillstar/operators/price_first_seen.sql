-- Earliest order date of each (product, line, 32-bit price).
{judged_feed},
{clean_feed}
SELECT product_name, product_line, product_price AS price, min(order_date) AS first_date
FROM clean GROUP BY ALL
