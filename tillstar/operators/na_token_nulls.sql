-- The raw feed with missing-value tokens as nulls.
{judged_feed}
SELECT source_file, row_idx, invoice_id, branch, city, first_name, last_name, salesman_firstname,
       salesman_lastname, email, phone_number, product, product_line, unit_price, quantity, sale_date,
       sale_time, payment
FROM raw
