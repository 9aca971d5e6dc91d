SELECT (3 - bit_count(grouping(work_item_id, chapter99, countryoforigin)))::INT AS group_depth,
       work_item_id, chapter99, countryoforigin, count(*) AS n_rows,
       count(DISTINCT (htsnum, chapter99, countryoforigin, tarifftype)) AS n_rules, count(DISTINCT htsnum) AS n_codes
FROM clean_rows
WHERE htsnum <> '' AND sheet_id IN (SELECT sheet_id FROM sheets WHERE review = 'approved')
GROUP BY ROLLUP (work_item_id, chapter99, countryoforigin)
HAVING count(*) > 0
