-- Unknown emails with every owner of the same name, or none.
{judged_feed},
{clean_feed},

new_clients AS (
  SELECT CAST((SELECT coalesce(max(client_id), 0) FROM wh_clients)
              + row_number() OVER (ORDER BY m, p, r) AS BIGINT) AS client_id,
         client_fname AS first_name, client_lname AS last_name
  FROM (SELECT client_fname, client_lname, arg_min(file_modified_at, (file_modified_at, file_path, row_idx)) AS m,
               arg_min(file_path, (file_modified_at, file_path, row_idx)) AS p,
               arg_min(row_idx, (file_modified_at, file_path, row_idx)) AS r
        FROM clean GROUP BY client_fname, client_lname) f
  WHERE EXISTS (SELECT 1 FROM clean c
                WHERE c.client_fname = f.client_fname AND c.client_lname = f.client_lname
                  AND NOT EXISTS (SELECT 1 FROM wh_clients k WHERE k.first_name = c.client_fname AND k.last_name = c.client_lname)
                  AND NOT EXISTS (SELECT 1 FROM wh_client_phones ph WHERE ph.phone_number = c.client_phone)
                  AND NOT EXISTS (SELECT 1 FROM wh_client_emails em WHERE em.email = c.client_email))
),
all_clients AS (SELECT client_id, first_name, last_name FROM wh_clients UNION ALL SELECT * FROM new_clients)

SELECT DISTINCT a.client_id AS person_id, c.client_email AS email
FROM clean c LEFT JOIN all_clients a ON a.first_name = c.client_fname AND a.last_name = c.client_lname
WHERE c.client_email IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM wh_client_emails e WHERE e.email = c.client_email)
