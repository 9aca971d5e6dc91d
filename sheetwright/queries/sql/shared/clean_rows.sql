SELECT sheet_id, row_no, work_item_id, saved_at,
       list(raw ORDER BY position) AS raw_cells,
       list(date_text IS NOT NULL ORDER BY position) AS is_date,
       '(' || string_agg(literal, ', ' ORDER BY position) || ')' AS row_tuple,
       list(clean ORDER BY position) AS texts,
       texts[1] AS htsnum,
       texts[2] AS chapter99,
       texts[3] AS countryoforigin,
       texts[4] AS starteffdate,
       texts[5] AS endeffdate,
       texts[6] AS tarifftype,
       texts[7] AS tariffgroup,
       texts[8] AS requiredstatuscode,
       texts[9] AS validationlevel,
       texts[10] AS exportdate
FROM sheet_cells
GROUP BY sheet_id, row_no, work_item_id, saved_at
