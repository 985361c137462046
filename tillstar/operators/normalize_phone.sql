-- Phones repaired from float notation.
{judged_feed}
SELECT source_file, row_idx,
       '+' || regexp_replace(regexp_replace(phone_number, '\.0$', ''), '^\+?0*([0-9])', '\1') AS phone
FROM judged WHERE phone_number IS NOT NULL
