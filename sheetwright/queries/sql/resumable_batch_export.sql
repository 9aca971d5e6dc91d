WITH approved AS (
    SELECT *, row_number() OVER (ORDER BY sheet_id, row_no) - 1 AS place
    FROM clean_rows
    WHERE sheet_id IN (SELECT sheet_id FROM sheets WHERE review = 'approved')
), batches AS (
    SELECT place // 1000 AS batch_id, arg_min(sheet_id, place) AS first_sheet_id, arg_min(row_no, place) AS first_row_no,
       count(*) AS n_rows,
       'INSERT INTO [dbo].[tariff_rules] ('
       || '[HTSNum], [Chapter99], [CountryofOrigin], [StartEffDate], [EndEffDate], '
       || '[TariffType], [TariffGroup], [RequiredStatusCode], [ValidationLevel], [ExportDate]'
       || E') VALUES \n ' || string_agg(row_tuple, E'\n,' ORDER BY place) || ';' AS statement
    FROM approved
    GROUP BY ALL
)
SELECT * EXCLUDE (statement), strlen(statement) AS n_bytes, sha256(statement) AS sha256 FROM batches
