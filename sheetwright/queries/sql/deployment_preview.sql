WITH classified AS (
    SELECT work_item_id,
           CASE WHEN row_number() OVER (PARTITION BY htsnum, chapter99, countryoforigin, tarifftype ORDER BY sheet_id, row_no) > 1
                    THEN 'repeated'
                WHEN [htsnum, chapter99, countryoforigin, tarifftype] NOT IN (
                    SELECT [htsnum, chapter99, countryoforigin, tarifftype] FROM stored_rules) THEN 'new'
                WHEN texts IN (SELECT texts FROM stored_rules) THEN 'identical'
                ELSE 'conflicting' END AS fate
    FROM staged_rows
)
SELECT work_item_id, count(*) AS n_staged, count(*) FILTER (fate = 'repeated') AS n_repeated,
       count(*) FILTER (fate = 'new') AS n_new, count(*) FILTER (fate = 'identical') AS n_identical,
       count(*) FILTER (fate = 'conflicting') AS n_conflicting
FROM classified
GROUP BY ALL
