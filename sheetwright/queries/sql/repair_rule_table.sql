WITH repaired AS (
    SELECT tariff_rules AS original, * REPLACE (
        CASE WHEN regexp_full_match(htsnum, '[0-9]+\.0') THEN htsnum[:-3]
             WHEN regexp_full_match(replace(htsnum, '.', ''), '[0-9]+') THEN replace(htsnum, '.', '')
             ELSE htsnum END AS htsnum,
        if(endeffdate::DATE = DATE '9999-12-31', TIMESTAMP '9999-12-31 23:59:59', endeffdate) AS endeffdate,
        nullif(exportdate, TIMESTAMP '1900-01-01') AS exportdate)
    FROM tariff_rules
)
SELECT htsnum, chapter99, countryoforigin,
       strftime(starteffdate, '%Y-%m-%d %H:%M:%S') AS starteffdate,
       strftime(endeffdate, '%Y-%m-%d %H:%M:%S') AS endeffdate,
       tarifftype, tariffgroup, requiredstatuscode, validationlevel,
       strftime(exportdate, '%Y-%m-%d %H:%M:%S') AS exportdate, work_item_id,
       htsnum IS DISTINCT FROM original.htsnum AS code_fixed,
       endeffdate IS DISTINCT FROM original.endeffdate AS end_fixed,
       exportdate IS DISTINCT FROM original.exportdate AS export_fixed
FROM repaired
