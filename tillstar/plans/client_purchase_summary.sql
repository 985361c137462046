-- Invoices, units, spend and purchase dates per client email.
{judged_feed},
{clean_feed}
SELECT client_email, count(DISTINCT (invoice_id, branch_name)) AS invoices, CAST(sum(amount) AS BIGINT) AS units,
       sum(CAST(amount AS DOUBLE) * CAST(product_price AS DOUBLE)) AS spend, min(order_date) AS first_date,
       max(order_date) AS last_date, count(DISTINCT (client_fname, client_lname)) AS names
FROM clean GROUP BY client_email
