-- The id of the next load batch.
SELECT CAST(coalesce(max(batch_id), 0) + 1 AS BIGINT) AS next_batch_id
FROM wh_etl_batch WHERE start_time IS NOT NULL AND finish_time IS NOT NULL
