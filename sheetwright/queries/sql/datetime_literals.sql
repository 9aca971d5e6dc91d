SELECT htsnum, chapter99, countryoforigin, tarifftype,
       coalesce('CAST(N''' || strftime(starteffdate, '%Y-%m-%d %H:%M:%S') || ''' AS DATETIME)', 'N''''') AS starteffdate,
       coalesce('CAST(N''' || strftime(endeffdate, '%Y-%m-%d %H:%M:%S') || ''' AS DATETIME)', 'N''''') AS endeffdate,
       coalesce('CAST(N''' || strftime(exportdate, '%Y-%m-%d %H:%M:%S') || ''' AS DATETIME)', 'N''''') AS exportdate
FROM tariff_rules
