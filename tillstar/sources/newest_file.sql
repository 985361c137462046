-- The landed file with the latest modification time.
SELECT path, file_name, modified_at FROM landed_files WHERE file_name LIKE '%.csv'
ORDER BY modified_at DESC, path ASC LIMIT 1
