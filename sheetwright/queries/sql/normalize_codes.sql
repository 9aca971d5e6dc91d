SELECT sheet_id, row_no,
       max(code) FILTER (position = 1) AS htsnum,
       max(code) FILTER (position = 2) AS chapter99,
       max(code) FILTER (position = 6) AS tarifftype
FROM (SELECT *, nullif(coalesce(t, clean), '') AS code FROM sheet_cells)
GROUP BY ALL
