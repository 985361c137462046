-- Whether each stored version is the open-ended one.
SELECT product_id, coalesce(date_to = DATE '9999-12-31', false) AS is_current FROM wh_products
