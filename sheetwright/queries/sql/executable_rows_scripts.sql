WITH scripts AS (
    SELECT file_id, list(row_tuple ORDER BY line_no) AS tuples, '[RowId], '
       || '[HTSNum], [Chapter99], [CountryofOrigin], [StartEffDate], [EndEffDate], '
       || '[TariffType], [TariffGroup], [RequiredStatusCode], [ValidationLevel], [ExportDate]' AS names
    FROM line_tuples
    WHERE row_tuple IS NOT NULL
    GROUP BY file_id
)
SELECT file_id, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
FROM (
    SELECT file_id,
           [' SELECT ' || names || ' INTO [dbo].[tariff_rules] ', E'\t FROM (VALUES ']
           || list_transform(tuples, lambda text, k: E'\t\t' || if(k = 1, '(', ',(') || k || ', ' || text[2:])
           || [') AS T(' || names || ');'] AS lines
    FROM scripts
)
