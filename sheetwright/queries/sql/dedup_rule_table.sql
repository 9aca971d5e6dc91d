SELECT htsnum, chapter99, countryoforigin, starteffdate, endeffdate,
       tarifftype, tariffgroup, requiredstatuscode, validationlevel, exportdate,
       min(work_item_id) AS work_item_id, count(*) AS n_copies
FROM stored_rules
GROUP BY ALL
