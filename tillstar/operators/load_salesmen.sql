-- New seller names numbered by first appearance.
{judged_feed},
{clean_feed}
SELECT CAST((SELECT coalesce(max(salesman_id), 0) FROM wh_salesmen)
            + row_number() OVER (ORDER BY m, p, r) AS BIGINT) AS salesman_id,
       salesman_fname AS first_name, salesman_lname AS last_name
FROM (SELECT salesman_fname, salesman_lname, arg_min(file_modified_at, (file_modified_at, file_path, row_idx)) AS m,
             arg_min(file_path, (file_modified_at, file_path, row_idx)) AS p,
             arg_min(row_idx, (file_modified_at, file_path, row_idx)) AS r
      FROM clean GROUP BY salesman_fname, salesman_lname) f
WHERE NOT EXISTS (SELECT 1 FROM wh_salesmen s WHERE s.first_name = f.salesman_fname AND s.last_name = f.salesman_lname)
