-- The landed file with the earliest modification time.
SELECT path, file_name, modified_at FROM landed_files WHERE file_name LIKE '%.csv'
ORDER BY modified_at ASC, path ASC LIMIT 1
