SELECT grid_id, col_no, max(nullif(coalesce(t, clean), '')) FILTER (row_no = 0) AS header,
       max(column_position)::INT AS column_position
FROM grid_values
GROUP BY ALL
