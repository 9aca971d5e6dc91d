SELECT work_item_id, htsnum, CASE WHEN htsnum = '' THEN 'empty' WHEN contains(htsnum, '.') THEN 'dot' ELSE 'other' END AS reason,
       count(*) AS n_rows
FROM stored_rules
WHERE work_item_id IS NOT NULL AND NOT regexp_full_match(htsnum, '[0-9]+')
GROUP BY ALL
