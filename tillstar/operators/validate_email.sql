-- Trimmed emails and whether their shape is valid.
{judged_feed}
SELECT source_file, row_idx, email_t AS email, regexp_matches(email_t, '[^@]+@[^@]+\.[^@]+') AS valid
FROM judged WHERE email IS NOT NULL
