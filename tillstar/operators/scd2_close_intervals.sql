-- Every version with recomputed end dates after adding the new ones.
{judged_feed},
{clean_feed},
new_versions AS (
  SELECT CAST((SELECT coalesce(max(product_id), 0) FROM wh_products)
              + row_number() OVER (ORDER BY date_from, product_name, product_line, price) AS BIGINT) AS product_id,
         product_name, product_line, CAST(NULL AS VARCHAR) AS product_description, price, date_from
  FROM (SELECT product_name, product_line, product_price AS price, min(order_date) AS date_from
        FROM clean c
        WHERE NOT EXISTS (SELECT 1 FROM wh_products p WHERE p.product_name = c.product_name
                          AND p.product_line = c.product_line AND p.price = c.product_price)
        GROUP BY product_name, product_line, product_price)
),
all_versions AS (
  SELECT product_id, product_name, product_line, product_description, price, date_from FROM wh_products
  UNION ALL SELECT * FROM new_versions
)

SELECT product_id, product_name, product_line, product_description, price, date_from,
       coalesce(lead(date_from) OVER w, DATE '9999-12-31') AS date_to,
       coalesce(lead(date_from) OVER w, DATE '9999-12-31') = DATE '9999-12-31' AS is_current
FROM all_versions
WINDOW w AS (PARTITION BY product_name, product_line, product_description ORDER BY date_from, product_id)
