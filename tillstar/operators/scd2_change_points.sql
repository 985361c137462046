-- Full feed price history: a version at every price change.
{judged_feed},
{clean_feed},
daily AS (
  SELECT product_name, product_line, order_date AS date_from,
         arg_max(product_price, (file_modified_at, file_path, row_idx)) AS price
  FROM clean GROUP BY product_name, product_line, order_date
),
starts AS (
  SELECT * FROM (
    SELECT *, lag(price) OVER (PARTITION BY product_name, product_line ORDER BY date_from) AS prev
    FROM daily) WHERE prev IS NULL OR prev <> price
),
versions AS (
  SELECT product_name, product_line, price, date_from,
         coalesce(lead(date_from) OVER (PARTITION BY product_name, product_line ORDER BY date_from),
                  DATE '9999-12-31') AS date_to
  FROM starts
)

SELECT product_name, product_line, price, date_from, date_to, date_to = DATE '9999-12-31' AS is_current
FROM versions
