-- New (branch_name, city) pairs numbered by first appearance.
{judged_feed},
{clean_feed}
SELECT CAST((SELECT coalesce(max(branch_id), 0) FROM wh_branches)
            + row_number() OVER (ORDER BY m, p, r) AS BIGINT) AS branch_id, branch_name, city
FROM (SELECT branch_name, city, arg_min(file_modified_at, (file_modified_at, file_path, row_idx)) AS m,
             arg_min(file_path, (file_modified_at, file_path, row_idx)) AS p,
             arg_min(row_idx, (file_modified_at, file_path, row_idx)) AS r
      FROM clean GROUP BY branch_name, city) f
WHERE NOT EXISTS (SELECT 1 FROM wh_branches b WHERE b.branch_name = f.branch_name AND b.city = f.city)
