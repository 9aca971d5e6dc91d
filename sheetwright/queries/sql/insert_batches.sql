WITH kept AS (SELECT * FROM clean_rows QUALIFY row_number() OVER (PARTITION BY raw_cells ORDER BY sheet_id, row_no) = 1)
SELECT place // 712 AS batch_id, count(*) AS n_rows,
       'INSERT INTO [dbo].[tariff_rules] ('
       || '[HTSNum], [Chapter99], [CountryofOrigin], [StartEffDate], [EndEffDate], '
       || '[TariffType], [TariffGroup], [RequiredStatusCode], [ValidationLevel], [ExportDate]'
       || E') VALUES \n ' || string_agg(row_tuple, E'\n,' ORDER BY place) || ';' AS statement
FROM (SELECT *, row_number() OVER (ORDER BY sheet_id, row_no) - 1 AS place FROM kept)
GROUP BY ALL
