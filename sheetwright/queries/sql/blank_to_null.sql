SELECT sheet_id, row_no,
       max(shown) FILTER (position = 1) AS htsnum,
       max(shown) FILTER (position = 2) AS chapter99,
       max(shown) FILTER (position = 3) AS countryoforigin,
       max(shown) FILTER (position = 4) AS starteffdate,
       max(shown) FILTER (position = 5) AS endeffdate,
       max(shown) FILTER (position = 6) AS tarifftype,
       max(shown) FILTER (position = 7) AS tariffgroup,
       max(shown) FILTER (position = 8) AS requiredstatuscode,
       max(shown) FILTER (position = 9) AS validationlevel,
       max(shown) FILTER (position = 10) AS exportdate,
       max(if(regexp_full_match(notes,
           '[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*'), NULL, notes)) AS notes
FROM (SELECT *, if(clean = '', NULL, coalesce(cell.s, clean)) AS shown FROM sheet_cells)
JOIN (SELECT sheet_id, row_no, notes FROM sheet_rows) USING (sheet_id, row_no)
GROUP BY ALL
