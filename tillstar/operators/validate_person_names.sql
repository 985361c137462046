-- Trimmed client and seller names and whether all four are valid.
{judged_feed}
SELECT source_file, row_idx, fn_t AS first_name, ln_t AS last_name, sfn_t AS salesman_firstname,
       sln_t AS salesman_lastname,
       regexp_matches(fn_t, '^[A-Za-z]') AND regexp_matches(ln_t, '^[A-Za-z]')
       AND regexp_matches(sfn_t, '^[A-Za-z]') AND regexp_matches(sln_t, '^[A-Za-z]') AS valid
FROM judged
WHERE first_name IS NOT NULL AND last_name IS NOT NULL AND salesman_firstname IS NOT NULL AND salesman_lastname IS NOT NULL
