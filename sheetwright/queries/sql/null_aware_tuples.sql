SELECT sheet_id, row_no,
       '(' || string_agg(CASE WHEN clean = '' THEN 'NULL'
                              WHEN kind = 'date_text' AND column_name NOT LIKE '%Date' THEN 'N''' || t || ''''
                              ELSE literal END, ', ' ORDER BY position) || ')' AS row_tuple,
       count(*) FILTER (clean = '')::INT AS n_nulls
FROM sheet_cells
GROUP BY ALL
