-- Rejected rows per file and error name, with their share of the file.
{judged_feed}
SELECT e.source_file, e.error, count(*) AS rows, CAST(count(*) AS DOUBLE) / max(t.n) AS share
FROM (SELECT DISTINCT source_file, row_idx, unnest(errors) AS error FROM judged WHERE len(errors) > 0) e
JOIN (SELECT source_file, count(*) AS n FROM sales_feed GROUP BY source_file) t USING (source_file)
GROUP BY e.source_file, e.error
