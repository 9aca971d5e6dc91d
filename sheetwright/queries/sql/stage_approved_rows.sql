SELECT sheet_id, row_no, work_item_id, htsnum, chapter99, countryoforigin, starteffdate, endeffdate,
       tarifftype, tariffgroup, requiredstatuscode, validationlevel, nullif(exportdate, '') AS exportdate
FROM staged_rows
