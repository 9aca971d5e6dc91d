WITH lacking AS (
    SELECT * FROM staged_rows ANTI JOIN stored_rules USING (htsnum, chapter99, countryoforigin, tarifftype)
    QUALIFY row_number() OVER (PARTITION BY htsnum, chapter99, countryoforigin, tarifftype ORDER BY sheet_id, row_no) = 1
), numbered AS (
    SELECT work_item_id, if(exportdate = '', row_tuple[:-5] || 'NULL)', row_tuple) AS row_tuple,
           row_number() OVER (PARTITION BY work_item_id ORDER BY sheet_id, row_no) - 1 AS place
    FROM lacking
)
SELECT work_item_id, place // 712 AS batch_id, count(*) AS n_rows,
       'INSERT INTO [dbo].[tariff_rules] ('
       || '[HTSNum], [Chapter99], [CountryofOrigin], [StartEffDate], [EndEffDate], '
       || '[TariffType], [TariffGroup], [RequiredStatusCode], [ValidationLevel], [ExportDate]'
       || E') VALUES \n ' || string_agg(row_tuple, E'\n,' ORDER BY place) || ';' AS statement
FROM numbered
GROUP BY ALL
