-- Null or repeated primary keys of the warehouse tables.
SELECT 'wh_branches' AS table_name, coalesce(CAST(branch_id AS VARCHAR), 'null') AS key_value, count(*) AS occurrences FROM wh_branches GROUP BY branch_id HAVING branch_id IS NULL OR count(*) > 1
UNION ALL SELECT 'wh_salesmen', coalesce(CAST(salesman_id AS VARCHAR), 'null'), count(*) FROM wh_salesmen GROUP BY salesman_id HAVING salesman_id IS NULL OR count(*) > 1
UNION ALL SELECT 'wh_clients', coalesce(CAST(client_id AS VARCHAR), 'null'), count(*) FROM wh_clients GROUP BY client_id HAVING client_id IS NULL OR count(*) > 1
UNION ALL SELECT 'wh_products', coalesce(CAST(product_id AS VARCHAR), 'null'), count(*) FROM wh_products GROUP BY product_id HAVING product_id IS NULL OR count(*) > 1
UNION ALL SELECT 'wh_etl_batch', coalesce(CAST(batch_id AS VARCHAR), 'null'), count(*) FROM wh_etl_batch GROUP BY batch_id HAVING batch_id IS NULL OR count(*) > 1
UNION ALL SELECT 'wh_orders', coalesce(CAST(invoice_id AS VARCHAR), 'null') || ',' || coalesce(CAST(branch_id AS VARCHAR), 'null'), count(*)
  FROM wh_orders GROUP BY invoice_id, branch_id HAVING invoice_id IS NULL OR branch_id IS NULL OR count(*) > 1
