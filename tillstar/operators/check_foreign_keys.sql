-- References that point to no parent row.
SELECT 'wh_client_phones.person_id' AS child, person_id AS value, count(*) AS rows FROM wh_client_phones
  WHERE person_id IS NOT NULL AND person_id NOT IN (SELECT client_id FROM wh_clients WHERE client_id IS NOT NULL) GROUP BY person_id
UNION ALL SELECT 'wh_client_emails.person_id', person_id, count(*) FROM wh_client_emails
  WHERE person_id IS NOT NULL AND person_id NOT IN (SELECT client_id FROM wh_clients WHERE client_id IS NOT NULL) GROUP BY person_id
UNION ALL SELECT 'wh_orders.client_id', client_id, count(*) FROM wh_orders
  WHERE client_id IS NOT NULL AND client_id NOT IN (SELECT client_id FROM wh_clients WHERE client_id IS NOT NULL) GROUP BY client_id
UNION ALL SELECT 'wh_orders.branch_id', branch_id, count(*) FROM wh_orders
  WHERE branch_id IS NOT NULL AND branch_id NOT IN (SELECT branch_id FROM wh_branches WHERE branch_id IS NOT NULL) GROUP BY branch_id
UNION ALL SELECT 'wh_orders.salesman_id', salesman_id, count(*) FROM wh_orders
  WHERE salesman_id IS NOT NULL AND salesman_id NOT IN (SELECT salesman_id FROM wh_salesmen WHERE salesman_id IS NOT NULL) GROUP BY salesman_id
UNION ALL SELECT 'wh_orders.batch_id', batch_id, count(*) FROM wh_orders
  WHERE batch_id IS NOT NULL AND batch_id NOT IN (SELECT batch_id FROM wh_etl_batch WHERE batch_id IS NOT NULL) GROUP BY batch_id
UNION ALL SELECT 'wh_order_lines.product_id', product_id, count(*) FROM wh_order_lines
  WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM wh_products WHERE product_id IS NOT NULL) GROUP BY product_id
UNION ALL SELECT 'wh_order_lines.invoice_id', invoice_id, count(*) FROM wh_order_lines
  WHERE invoice_id IS NOT NULL AND invoice_id NOT IN (SELECT invoice_id FROM wh_orders WHERE invoice_id IS NOT NULL) GROUP BY invoice_id
