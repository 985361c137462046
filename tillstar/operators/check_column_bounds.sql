-- Values longer than their declared width, in the warehouse and the clean feed.
{judged_feed},
{clean_feed}
SELECT 'wh_clients' AS table_name, 'first_name' AS column_name, first_name AS value, CAST(length(first_name) AS INTEGER) AS length FROM wh_clients WHERE length(first_name) > 20
UNION ALL SELECT 'wh_clients' AS table_name, 'last_name' AS column_name, last_name AS value, CAST(length(last_name) AS INTEGER) AS length FROM wh_clients WHERE length(last_name) > 20
UNION ALL SELECT 'wh_salesmen' AS table_name, 'first_name' AS column_name, first_name AS value, CAST(length(first_name) AS INTEGER) AS length FROM wh_salesmen WHERE length(first_name) > 20
UNION ALL SELECT 'wh_salesmen' AS table_name, 'last_name' AS column_name, last_name AS value, CAST(length(last_name) AS INTEGER) AS length FROM wh_salesmen WHERE length(last_name) > 20
UNION ALL SELECT 'wh_client_phones' AS table_name, 'phone_number' AS column_name, phone_number AS value, CAST(length(phone_number) AS INTEGER) AS length FROM wh_client_phones WHERE length(phone_number) > 15
UNION ALL SELECT 'wh_client_emails' AS table_name, 'email' AS column_name, email AS value, CAST(length(email) AS INTEGER) AS length FROM wh_client_emails WHERE length(email) > 30
UNION ALL SELECT 'wh_products' AS table_name, 'product_name' AS column_name, product_name AS value, CAST(length(product_name) AS INTEGER) AS length FROM wh_products WHERE length(product_name) > 20
UNION ALL SELECT 'wh_products' AS table_name, 'product_line' AS column_name, product_line AS value, CAST(length(product_line) AS INTEGER) AS length FROM wh_products WHERE length(product_line) > 20
UNION ALL SELECT 'wh_products' AS table_name, 'product_description' AS column_name, product_description AS value, CAST(length(product_description) AS INTEGER) AS length FROM wh_products WHERE length(product_description) > 50
UNION ALL SELECT 'staging' AS table_name, 'client_fname' AS column_name, client_fname AS value, CAST(length(client_fname) AS INTEGER) AS length FROM clean WHERE length(client_fname) > 20
UNION ALL SELECT 'staging' AS table_name, 'client_lname' AS column_name, client_lname AS value, CAST(length(client_lname) AS INTEGER) AS length FROM clean WHERE length(client_lname) > 20
UNION ALL SELECT 'staging' AS table_name, 'salesman_fname' AS column_name, salesman_fname AS value, CAST(length(salesman_fname) AS INTEGER) AS length FROM clean WHERE length(salesman_fname) > 20
UNION ALL SELECT 'staging' AS table_name, 'salesman_lname' AS column_name, salesman_lname AS value, CAST(length(salesman_lname) AS INTEGER) AS length FROM clean WHERE length(salesman_lname) > 20
UNION ALL SELECT 'staging' AS table_name, 'client_phone' AS column_name, client_phone AS value, CAST(length(client_phone) AS INTEGER) AS length FROM clean WHERE length(client_phone) > 15
UNION ALL SELECT 'staging' AS table_name, 'client_email' AS column_name, client_email AS value, CAST(length(client_email) AS INTEGER) AS length FROM clean WHERE length(client_email) > 30
UNION ALL SELECT 'staging' AS table_name, 'product_name' AS column_name, product_name AS value, CAST(length(product_name) AS INTEGER) AS length FROM clean WHERE length(product_name) > 20
UNION ALL SELECT 'staging' AS table_name, 'product_line' AS column_name, product_line AS value, CAST(length(product_line) AS INTEGER) AS length FROM clean WHERE length(product_line) > 20
