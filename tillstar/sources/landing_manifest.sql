-- Landed CSV files with size and modification time.
SELECT path, file_name, size_bytes, modified_at FROM landed_files WHERE file_name LIKE '%.csv'
