-- Invoice numbers held by headers at two or more branches.
SELECT invoice_id, count(DISTINCT branch_id) AS branches,
       list_sort(list(DISTINCT branch_id)) AS branch_ids
FROM wh_orders WHERE branch_id IS NOT NULL
GROUP BY invoice_id HAVING count(DISTINCT branch_id) >= 2
