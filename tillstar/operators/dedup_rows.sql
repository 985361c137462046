-- Rows repeating an earlier row of the same file.
{judged_feed}
SELECT source_file, row_idx, 'duplicate' AS error FROM judged WHERE dup
