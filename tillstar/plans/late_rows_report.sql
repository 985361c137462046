-- Per file, rows dated more than a day before the file landed.
{judged_feed},
{clean_feed}
SELECT lf.file_name, count(*) AS late_rows, CAST(max(CAST(lf.modified_at AS DATE) - c.order_date) AS INTEGER) AS max_lag_days
FROM clean c JOIN landed_files lf ON lf.file_name = c.source_file
WHERE CAST(lf.modified_at AS DATE) - c.order_date > 1
GROUP BY lf.file_name
