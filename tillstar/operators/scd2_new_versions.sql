-- Price triples never stored in any version.
{judged_feed},
{clean_feed}
SELECT product_name, product_line, product_price AS price, min(order_date) AS date_from,
       CAST(NULL AS VARCHAR) AS product_description
FROM clean c
WHERE NOT EXISTS (SELECT 1 FROM wh_products p WHERE p.product_name = c.product_name
                  AND p.product_line = c.product_line AND p.price = c.product_price)
GROUP BY product_name, product_line, product_price
