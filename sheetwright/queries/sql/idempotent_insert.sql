WITH lacking AS (
    SELECT * FROM staged_rows ANTI JOIN stored_rules USING (htsnum, chapter99, countryoforigin, tarifftype)
    QUALIFY row_number() OVER (PARTITION BY htsnum, chapter99, countryoforigin, tarifftype ORDER BY sheet_id, row_no) = 1
)
SELECT htsnum, chapter99, countryoforigin,
       strftime(starteffdate, '%Y-%m-%d %H:%M:%S') AS starteffdate,
       strftime(endeffdate, '%Y-%m-%d %H:%M:%S') AS endeffdate,
       tarifftype, tariffgroup, requiredstatuscode, validationlevel,
       strftime(exportdate, '%Y-%m-%d %H:%M:%S') AS exportdate, work_item_id, false AS inserted
FROM tariff_rules
UNION ALL
SELECT htsnum, chapter99, countryoforigin, starteffdate, endeffdate,
       tarifftype, tariffgroup, requiredstatuscode, validationlevel, nullif(exportdate, '') AS exportdate, work_item_id, true
FROM lacking
