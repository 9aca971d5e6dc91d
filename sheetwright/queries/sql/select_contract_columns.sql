WITH headers AS (
    SELECT grid_id, col_no, column_position AS position
    FROM grid_values
    WHERE column_position IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY grid_id) = 10 AND count(DISTINCT column_position) OVER (PARTITION BY grid_id) = 10
), data_rows AS (
    SELECT grid_id, unnest(generate_series(1, max(row_no))) AS row_no FROM grid_values WHERE kind <> 'missing' GROUP BY grid_id
)
SELECT grid_id, row_no,
       max(coalesce(clean, '')) FILTER (position = 1) AS htsnum,
       max(coalesce(clean, '')) FILTER (position = 2) AS chapter99,
       max(coalesce(clean, '')) FILTER (position = 3) AS countryoforigin,
       max(coalesce(clean, '')) FILTER (position = 4) AS starteffdate,
       max(coalesce(clean, '')) FILTER (position = 5) AS endeffdate,
       max(coalesce(clean, '')) FILTER (position = 6) AS tarifftype,
       max(coalesce(clean, '')) FILTER (position = 7) AS tariffgroup,
       max(coalesce(clean, '')) FILTER (position = 8) AS requiredstatuscode,
       max(coalesce(clean, '')) FILTER (position = 9) AS validationlevel,
       max(coalesce(clean, '')) FILTER (position = 10) AS exportdate
FROM data_rows JOIN headers USING (grid_id) LEFT JOIN grid_values USING (grid_id, row_no, col_no)
GROUP BY ALL
