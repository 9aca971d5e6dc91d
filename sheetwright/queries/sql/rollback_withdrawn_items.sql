SELECT htsnum, chapter99, countryoforigin,
       strftime(starteffdate, '%Y-%m-%d %H:%M:%S') AS starteffdate,
       strftime(endeffdate, '%Y-%m-%d %H:%M:%S') AS endeffdate,
       tarifftype, tariffgroup, requiredstatuscode, validationlevel,
       strftime(exportdate, '%Y-%m-%d %H:%M:%S') AS exportdate, work_item_id
FROM tariff_rules ANTI JOIN (SELECT work_item_id FROM work_items WHERE item_state = 'withdrawn') USING (work_item_id)
