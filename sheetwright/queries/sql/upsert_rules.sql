WITH latest AS (
    SELECT * FROM staged_rows
    QUALIFY row_number() OVER (
        PARTITION BY htsnum, chapter99, countryoforigin, tarifftype, starteffdate ORDER BY sheet_id DESC, row_no DESC) = 1
)
SELECT stored.original.htsnum AS htsnum,
       stored.original.chapter99 AS chapter99,
       stored.original.countryoforigin AS countryoforigin,
       strftime(stored.original.starteffdate, '%Y-%m-%d %H:%M:%S') AS starteffdate,
       if(stored.texts <> latest.texts, latest.endeffdate,
          strftime(stored.original.endeffdate, '%Y-%m-%d %H:%M:%S')) AS endeffdate,
       stored.original.tarifftype AS tarifftype,
       if(stored.texts <> latest.texts, latest.tariffgroup, stored.original.tariffgroup) AS tariffgroup,
       if(stored.texts <> latest.texts, latest.requiredstatuscode, stored.original.requiredstatuscode) AS requiredstatuscode,
       if(stored.texts <> latest.texts, latest.validationlevel, stored.original.validationlevel) AS validationlevel,
       if(stored.texts <> latest.texts, nullif(latest.exportdate, ''),
          strftime(stored.original.exportdate, '%Y-%m-%d %H:%M:%S')) AS exportdate,
       if(stored.texts <> latest.texts, latest.work_item_id, stored.original.work_item_id) AS work_item_id,
       if(stored.texts <> latest.texts, 'updated', 'kept') AS outcome
FROM stored_rules AS stored LEFT JOIN latest USING (htsnum, chapter99, countryoforigin, tarifftype, starteffdate)
UNION ALL
SELECT htsnum, chapter99, countryoforigin, starteffdate, endeffdate,
       tarifftype, tariffgroup, requiredstatuscode, validationlevel, nullif(exportdate, '') AS exportdate, work_item_id, 'inserted'
FROM latest ANTI JOIN stored_rules USING (htsnum, chapter99, countryoforigin, tarifftype, starteffdate)
