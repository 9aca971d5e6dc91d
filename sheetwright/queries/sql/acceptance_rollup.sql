WITH declared AS (
    SELECT work_item_id, coalesce(chapter99, '') AS chapter99,
           if(count(DISTINCT declared_rows) = 1, max(declared_rows), NULL) AS declared_rows
    FROM heading_criteria
    GROUP BY 1, 2
), actual AS (
    SELECT work_item_id, chapter99, count(*) AS n FROM stored_rules WHERE work_item_id IS NOT NULL GROUP BY ALL
), headings AS (
    SELECT work_item_id, count(*) FILTER (declared_rows IS DISTINCT FROM coalesce(n, 0)) AS bad_headings
    FROM declared FULL JOIN actual USING (work_item_id, chapter99)
    GROUP BY ALL
), loaded AS (
    SELECT work_item_id, count(*) AS rules,
           count(*) FILTER (original.endeffdate IS DISTINCT FROM TIMESTAMP '9999-12-31 23:59:59') AS bad_ends,
           count(*) FILTER (occurrence = 2) AS duplicates,
           count(*) FILTER (NOT regexp_full_match(htsnum, '[0-9]+')) AS bad_codes
    FROM (
        SELECT *, row_number() OVER (PARTITION BY work_item_id, htsnum, chapter99, countryoforigin, tarifftype) AS occurrence
        FROM stored_rules
    )
    GROUP BY ALL
)
SELECT work_item_id, coalesce(rules, 0) AS n_rules, coalesce(bad_headings, 0) AS n_bad_headings,
       coalesce(bad_ends, 0) AS n_bad_end_dates, coalesce(duplicates, 0) AS n_duplicate_keys,
       coalesce(bad_codes, 0) AS n_bad_codes,
       if(n_rules > 0 AND n_bad_headings + n_bad_end_dates + n_duplicate_keys + n_bad_codes = 0, 'PASS', 'FAIL') AS verdict
FROM work_items LEFT JOIN loaded USING (work_item_id) LEFT JOIN headings USING (work_item_id)
