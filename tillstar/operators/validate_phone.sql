-- Repaired, trimmed phones and whether they are valid.
{judged_feed}
SELECT source_file, row_idx, phone_t AS phone, regexp_full_match(phone_t, '\+?1?[0-9]*') AS valid
FROM judged WHERE phone_number IS NOT NULL
