SELECT * FROM clean_rows
WHERE sheet_id IN (SELECT sheet_id FROM sheets WHERE review = 'approved')
  AND regexp_full_match(htsnum, '[0-9]+') AND is_date[4] AND endeffdate = '9999-12-31 23:59:59'
  AND (exportdate = '' OR is_date[10])
