-- Every logged error entry with its position and numeric code.
{judged_feed}
SELECT source_file, row_idx, CAST(pos - 1 AS INTEGER) AS pos, error,
       CAST(CASE error WHEN 'duplicate' THEN 1 WHEN 'missing_value' THEN 2 WHEN 'invalid_email' THEN 3
            WHEN 'invalid_phone' THEN 4 WHEN 'negative_value' THEN 5 WHEN 'invalid_date' THEN 6
            WHEN 'invalid_time' THEN 7 WHEN 'invalid_person_name' THEN 8 WHEN 'invalid_invoice_id' THEN 9
            WHEN 'invalid_price' THEN 10 WHEN 'invalid_quantity' THEN 11 END AS INTEGER) AS code
FROM (SELECT source_file, row_idx, unnest(errors) AS error, generate_subscripts(errors, 1) AS pos
      FROM judged WHERE len(errors) > 0)
