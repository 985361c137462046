-- Landed files whose header is not the expected one.
WITH h AS (
  SELECT path, file_name, header, list_transform(string_split(header, ','), lambda x: trim(x)) AS names,
         ['Invoice_ID', 'Branch', 'City', 'First_name', 'Last_name', 'Salesman_firstname', 'Salesman_lastname',
          'Email', 'Phone_number', 'product', 'Product_line', 'Unit_price', 'Quantity', 'Date', 'Time', 'Payment'] AS expected
  FROM landed_files)
SELECT path, file_name, header,
       CASE WHEN list_sort(names) = list_sort(expected) THEN 'order' ELSE 'names' END AS problem
FROM h WHERE names <> expected
