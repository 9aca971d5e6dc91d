SELECT sheet_id, row_no, row_number() OVER (ORDER BY sheet_id, row_no) AS row_id FROM sheet_rows
