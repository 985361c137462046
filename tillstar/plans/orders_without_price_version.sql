-- Lines of a known product with no version valid on the order date.
WITH pairs AS (
  SELECT l.product_id, o.order_date
  FROM wh_orders o
  JOIN wh_order_lines l ON o.invoice_id = l.invoice_id
  LEFT JOIN wh_products p ON l.product_id = p.product_id
       AND o.order_date >= p.date_from AND o.order_date < p.date_to
  WHERE p.price IS NULL AND l.product_id IS NOT NULL
)
SELECT n.product_name, count(*) AS lines, min(order_date) AS first_date, max(order_date) AS last_date
FROM pairs JOIN wh_products n ON n.product_id = pairs.product_id
GROUP BY n.product_name
