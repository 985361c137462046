{judged_feed}
-- The rows the eleven cleaning rules keep, typed as the staging table.
SELECT source_file, row_idx,
       CAST(trunc(inv_num) AS INTEGER) AS invoice_id, branch AS branch_name, city,
       fn_t AS client_fname, ln_t AS client_lname, sfn_t AS salesman_fname, sln_t AS salesman_lname,
       email_t AS client_email, phone_t AS client_phone, product AS product_name, product_line,
       CAST(price_num AS FLOAT) AS product_price, CAST(trunc(qty_num) AS INTEGER) AS amount,
       d AS order_date, t AS order_time, payment AS payment_method
FROM judged WHERE len(errors) = 0
