-- Lines of the newest file with no equal stored line.
{judged_feed},
{clean_feed},
newest AS (SELECT file_name FROM landed_files WHERE file_name LIKE '%.csv' ORDER BY modified_at DESC, path ASC LIMIT 1),
batch AS (SELECT * FROM clean WHERE source_file = (SELECT file_name FROM newest)),
next_batch AS (SELECT CAST(coalesce(max(batch_id), 0) + 1 AS BIGINT) AS id FROM wh_etl_batch
               WHERE start_time IS NOT NULL AND finish_time IS NOT NULL),
new_branches AS (
  SELECT CAST((SELECT coalesce(max(branch_id), 0) FROM wh_branches) + row_number() OVER (ORDER BY r) AS BIGINT) AS branch_id,
         branch_name, city
  FROM (SELECT branch_name, city, min(row_idx) AS r FROM batch GROUP BY branch_name, city) f
  WHERE NOT EXISTS (SELECT 1 FROM wh_branches b WHERE b.branch_name = f.branch_name AND b.city = f.city)
),
new_sellers AS (
  SELECT CAST((SELECT coalesce(max(salesman_id), 0) FROM wh_salesmen) + row_number() OVER (ORDER BY r) AS BIGINT) AS salesman_id,
         salesman_fname AS first_name, salesman_lname AS last_name
  FROM (SELECT salesman_fname, salesman_lname, min(row_idx) AS r FROM batch GROUP BY salesman_fname, salesman_lname) f
  WHERE NOT EXISTS (SELECT 1 FROM wh_salesmen s WHERE s.first_name = f.salesman_fname AND s.last_name = f.salesman_lname)
),
new_clients AS (
  SELECT CAST((SELECT coalesce(max(client_id), 0) FROM wh_clients) + row_number() OVER (ORDER BY r) AS BIGINT) AS client_id,
         client_fname AS first_name, client_lname AS last_name
  FROM (SELECT client_fname, client_lname, min(row_idx) AS r FROM batch GROUP BY client_fname, client_lname) f
  WHERE EXISTS (SELECT 1 FROM batch c
                WHERE c.client_fname = f.client_fname AND c.client_lname = f.client_lname
                  AND NOT EXISTS (SELECT 1 FROM wh_clients k WHERE k.first_name = c.client_fname AND k.last_name = c.client_lname)
                  AND NOT EXISTS (SELECT 1 FROM wh_client_phones ph WHERE ph.phone_number = c.client_phone)
                  AND NOT EXISTS (SELECT 1 FROM wh_client_emails em WHERE em.email = c.client_email))
),
all_clients AS (SELECT client_id, first_name, last_name FROM wh_clients UNION ALL SELECT * FROM new_clients),
new_phones AS (
  SELECT DISTINCT a.client_id AS person_id, c.client_phone AS phone_number
  FROM batch c JOIN all_clients a ON a.first_name = c.client_fname AND a.last_name = c.client_lname
  WHERE NOT EXISTS (SELECT 1 FROM wh_client_phones p WHERE p.phone_number = c.client_phone)
),
phones AS (SELECT person_id, phone_number FROM wh_client_phones UNION ALL SELECT * FROM new_phones),
sellers AS (SELECT salesman_id, first_name, last_name FROM wh_salesmen UNION ALL SELECT * FROM new_sellers),
branches AS (SELECT branch_id, branch_name, city FROM wh_branches UNION ALL SELECT * FROM new_branches),
resolved AS (
  SELECT b.source_file, b.row_idx, b.invoice_id, p.person_id AS client_id, (SELECT id FROM next_batch) AS batch_id,
         br.branch_id, s.salesman_id, b.order_date, b.order_time, b.payment_method
  FROM batch b
  LEFT JOIN phones p ON p.phone_number = b.client_phone
  LEFT JOIN sellers s ON s.first_name = b.salesman_fname AND s.last_name = b.salesman_lname
  LEFT JOIN branches br ON br.branch_name = b.branch_name
),
headers AS (
  SELECT invoice_id, v.client_id, v.batch_id, branch_id, v.salesman_id, v.order_date, v.order_time, v.payment_method
  FROM (SELECT invoice_id, branch_id,
               arg_max(struct_pack(client_id, batch_id, salesman_id, order_date, order_time, payment_method),
                       (row_idx, client_id IS NOT NULL, coalesce(client_id, 0))) AS v
        FROM resolved WHERE branch_id IS NOT NULL AND invoice_id IS NOT NULL
        GROUP BY invoice_id, branch_id)
),
new_versions AS (
  SELECT CAST((SELECT coalesce(max(product_id), 0) FROM wh_products)
              + row_number() OVER (ORDER BY date_from, product_name, product_line, price) AS BIGINT) AS product_id,
         product_name
  FROM (SELECT product_name, product_line, product_price AS price, min(order_date) AS date_from
        FROM batch c
        WHERE NOT EXISTS (SELECT 1 FROM wh_products p WHERE p.product_name = c.product_name
                          AND p.product_line = c.product_line AND p.price = c.product_price)
        GROUP BY product_name, product_line, product_price)
),
versions AS (SELECT product_id, product_name FROM wh_products UNION ALL SELECT * FROM new_versions),
new_headers AS (
  SELECT invoice_id FROM headers h
  WHERE NOT EXISTS (SELECT 1 FROM wh_orders o WHERE o.invoice_id = h.invoice_id AND o.branch_id = h.branch_id)
),
all_headers AS (SELECT invoice_id FROM wh_orders UNION ALL SELECT invoice_id FROM new_headers),
lines AS (
  SELECT b.source_file, b.row_idx, h.invoice_id, v.product_id, CAST(b.amount AS DECIMAL(10,2)) AS order_amount
  FROM batch b
  LEFT JOIN all_headers h ON h.invoice_id = b.invoice_id
  LEFT JOIN versions v ON v.product_name = b.product_name
)

SELECT invoice_id, product_id, order_amount FROM lines l
WHERE NOT EXISTS (SELECT 1 FROM wh_order_lines s WHERE s.invoice_id = l.invoice_id
                  AND s.product_id = l.product_id AND s.order_amount = l.order_amount)
