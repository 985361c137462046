-- Detail view from the clean feed, every line counted once.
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

SELECT c.invoice_id, c.client_fname || ' ' || c.client_lname AS client_name, c.branch_name,
       c.city AS branch_city, c.salesman_fname || ' ' || c.salesman_lname AS salesman_name,
       c.order_date, c.order_time, c.payment_method, c.product_name, c.product_line,
       CAST(NULL AS VARCHAR) AS product_description, v.price,
       SUM(CAST(c.amount AS DECIMAL(10,2))) AS quantity
FROM clean c LEFT JOIN versions v ON v.product_name = c.product_name AND v.product_line = c.product_line
     AND v.date_from <= c.order_date AND c.order_date < v.date_to
GROUP BY ALL
