SELECT sheet_id, row_no, work_item_id, htsnum, chapter99, countryoforigin, starteffdate, endeffdate,
       tarifftype, tariffgroup, requiredstatuscode, validationlevel, exportdate,
       count(*) OVER (PARTITION BY raw_cells) AS n_copies
FROM clean_rows
QUALIFY row_number() OVER (PARTITION BY raw_cells ORDER BY sheet_id, row_no) = 1
