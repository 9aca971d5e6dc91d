SELECT folder, place // 500 AS batch_id, count(*) AS n_rows,
       'INSERT INTO [dbo].[tariff_rules] ('
       || '[HTSNum], [Chapter99], [CountryofOrigin], [StartEffDate], [EndEffDate], '
       || '[TariffType], [TariffGroup], [RequiredStatusCode], [ValidationLevel], [ExportDate]'
       || E') VALUES \n ' || string_agg(row_tuple, E'\n,' ORDER BY place) || ';' AS statement
FROM (SELECT *, row_number() OVER (PARTITION BY folder ORDER BY batch_no, tuple_no) - 1 AS place FROM file_tuples)
GROUP BY ALL
