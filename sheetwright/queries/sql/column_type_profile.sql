SELECT column_name, kind, count(*) AS n_cells, count(DISTINCT sheet_id) AS n_sheets,
       min(length(clean))::INT AS min_length, max(length(clean))::INT AS max_length
FROM sheet_cells
GROUP BY ALL
