WITH rendered AS (
    SELECT '(' || array_to_string(list_transform([
        'N''' || replace(htsnum, '''', '''''') || '''',
        'N''' || replace(chapter99, '''', '''''') || '''',
        'N''' || replace(countryoforigin, '''', '''''') || '''',
        'CAST(N''' || replace(strftime(starteffdate, '%Y-%m-%d %H:%M:%S.%g'), '.000', '') || ''' AS DATETIME)',
        'CAST(N''' || replace(strftime(endeffdate, '%Y-%m-%d %H:%M:%S.%g'), '.000', '') || ''' AS DATETIME)',
        'N''' || replace(tarifftype, '''', '''''') || '''',
        'N''' || replace(tariffgroup, '''', '''''') || '''',
        'N''' || replace(requiredstatuscode, '''', '''''') || '''',
        'N''' || replace(validationlevel, '''', '''''') || '''',
        'CAST(N''' || replace(strftime(exportdate, '%Y-%m-%d %H:%M:%S.%g'), '.000', '') || ''' AS DATETIME)'
    ], lambda literal: coalesce(literal, 'NULL')), ', ') || ')' AS row_tuple
    FROM tariff_rules
)
SELECT place // 1000 AS batch_id, count(*) AS n_rows,
       'INSERT INTO [dbo].[tariff_rules_backup] ('
       || '[HTSNum], [Chapter99], [CountryofOrigin], [StartEffDate], [EndEffDate], '
       || '[TariffType], [TariffGroup], [RequiredStatusCode], [ValidationLevel], [ExportDate]'
       || E') VALUES \n ' || string_agg(row_tuple, E'\n,' ORDER BY place) || ';' AS statement
FROM (SELECT *, row_number() OVER (ORDER BY row_tuple) - 1 AS place FROM rendered)
GROUP BY ALL
