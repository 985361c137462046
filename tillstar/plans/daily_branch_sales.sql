-- Units, lines, invoices and revenue per branch and day.
{judged_feed},
{clean_feed}
SELECT branch_name, city, order_date, count(*) AS lines, count(DISTINCT invoice_id) AS invoices,
       CAST(sum(amount) AS BIGINT) AS units, sum(CAST(amount AS DOUBLE) * CAST(product_price AS DOUBLE)) AS revenue
FROM clean GROUP BY branch_name, city, order_date
