WITH kept AS (
    SELECT * FROM clean_rows QUALIFY row_number() OVER (PARTITION BY work_item_id, raw_cells ORDER BY sheet_id, row_no) = 1
), scripts AS (
    SELECT work_item_id, list(row_tuple ORDER BY sheet_id, row_no) AS tuples, '[RowId], '
       || '[HTSNum], [Chapter99], [CountryofOrigin], [StartEffDate], [EndEffDate], '
       || '[TariffType], [TariffGroup], [RequiredStatusCode], [ValidationLevel], [ExportDate]' AS names
    FROM kept
    GROUP BY work_item_id
)
SELECT work_item_id, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
FROM (
    SELECT work_item_id,
           [' SELECT ' || names || ' INTO [dbo].[tariff_rules] ', E'\t FROM (VALUES ']
           || list_transform(tuples, lambda text, k: E'\t\t' || if(k = 1, '(', ',(') || k || ', ' || text[2:])
           || [') AS T(' || names || ');'] AS lines
    FROM scripts
)
