SELECT work_item_id, htsnum, chapter99, countryoforigin, tarifftype, count(*) AS n_rows, count(DISTINCT texts) AS n_variants
FROM stored_rules
WHERE work_item_id IS NOT NULL
GROUP BY ALL
HAVING n_rows > 1
