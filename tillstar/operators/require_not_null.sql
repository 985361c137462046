-- Rows with missing cells, one entry per missing cell.
{judged_feed}
SELECT source_file, row_idx, CAST(missing AS INTEGER) AS missing,
       list_transform(range(missing), lambda x: 'missing_value') AS errors
FROM judged WHERE missing > 0
