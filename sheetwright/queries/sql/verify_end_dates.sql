SELECT work_item_id, count(*) AS n_rows,
       count(*) FILTER (endeffdate = TIMESTAMP '9999-12-31 23:59:59') AS n_correct,
       count(*) FILTER (endeffdate = TIMESTAMP '9999-12-31') AS n_midnight,
       count(*) FILTER (endeffdate IS NULL) AS n_null,
       count(*) FILTER (endeffdate NOT IN (TIMESTAMP '9999-12-31 23:59:59', TIMESTAMP '9999-12-31')) AS n_other,
       if(n_correct = n_rows, 'PASS', 'FAIL') AS verdict
FROM tariff_rules
WHERE work_item_id IS NOT NULL
GROUP BY work_item_id
