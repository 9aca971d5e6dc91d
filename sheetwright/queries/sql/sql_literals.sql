SELECT sheet_id, row_no,
       max(literal) FILTER (position = 1) AS htsnum,
       max(literal) FILTER (position = 2) AS chapter99,
       max(literal) FILTER (position = 3) AS countryoforigin,
       max(literal) FILTER (position = 4) AS starteffdate,
       max(literal) FILTER (position = 5) AS endeffdate,
       max(literal) FILTER (position = 6) AS tarifftype,
       max(literal) FILTER (position = 7) AS tariffgroup,
       max(literal) FILTER (position = 8) AS requiredstatuscode,
       max(literal) FILTER (position = 9) AS validationlevel,
       max(literal) FILTER (position = 10) AS exportdate,
       '(' || string_agg(literal, ', ' ORDER BY position) || ')' AS row_tuple
FROM sheet_cells
GROUP BY ALL
