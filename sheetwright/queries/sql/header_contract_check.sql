WITH grids AS (
    SELECT grid_id, coalesce(list(t) FILTER (row_no = 0), []) AS headers,
       count(*) FILTER (row_no = 0 AND clean <> '' AND column_position IS NULL) AS n_extra,
       ['HTSNum', 'Chapter99', 'CountryofOrigin', 'StartEffDate', 'EndEffDate',
        'TariffType', 'TariffGroup', 'RequiredStatusCode', 'ValidationLevel', 'ExportDate'] AS names
    FROM grid_values
    GROUP BY grid_id
), counted AS (
    SELECT *, list_filter(names, lambda name: len(list_filter(headers, lambda h: h = name)) = 0) AS missing,
           list_filter(names, lambda name: len(list_filter(headers, lambda h: h = name)) > 1) AS repeated
    FROM grids
)
SELECT grid_id, len(missing) + len(repeated) = 0 AS is_valid, coalesce(array_to_string(missing, ','), '') AS missing_columns,
       coalesce(array_to_string(repeated, ','), '') AS repeated_columns, n_extra
FROM counted
