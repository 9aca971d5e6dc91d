SELECT sheet_id, row_no,
       max(date_text) FILTER (position = 4) AS starteffdate,
       max(date_text) FILTER (position = 5) AS endeffdate,
       max(date_text) FILTER (position = 10) AS exportdate,
       count(*) FILTER (column_name LIKE '%Date' AND clean <> '' AND date_text IS NULL)::INT AS n_unparsed
FROM sheet_cells
GROUP BY ALL
