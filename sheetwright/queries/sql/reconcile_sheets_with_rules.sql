WITH approved AS (
    SELECT work_item_id, htsnum, chapter99, countryoforigin, tarifftype, list(DISTINCT texts ORDER BY texts) AS variants
    FROM staged_rows
    GROUP BY ALL
), stored AS (
    SELECT work_item_id, htsnum, chapter99, countryoforigin, tarifftype, list(DISTINCT texts ORDER BY texts) AS variants
    FROM stored_rules
    GROUP BY ALL
)
SELECT work_item_id, htsnum, chapter99, countryoforigin, tarifftype,
       coalesce(len(approved.variants), 0) AS n_approved, coalesce(len(stored.variants), 0) AS n_stored,
       CASE WHEN n_stored = 0 THEN 'missing' WHEN n_approved = 0 THEN 'unexpected' ELSE 'different' END AS finding
FROM approved FULL JOIN stored USING (work_item_id, htsnum, chapter99, countryoforigin, tarifftype)
WHERE approved.variants IS DISTINCT FROM stored.variants
  AND work_item_id IN (SELECT work_item_id FROM work_items WHERE item_state = 'deployed')
