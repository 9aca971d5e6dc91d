WITH declared AS (
    SELECT work_item_id, coalesce(chapter99, '') AS chapter99,
           if(count(DISTINCT declared_rows) = 1, max(declared_rows), NULL) AS declared_rows
    FROM heading_criteria
    GROUP BY 1, 2
), actual AS (
    SELECT work_item_id, chapter99, count(*) AS n FROM stored_rules WHERE work_item_id IS NOT NULL GROUP BY ALL
)
SELECT work_item_id, chapter99, declared_rows, coalesce(n, 0) AS actual_rows,
       if(declared_rows = actual_rows, 'PASS', 'FAIL') AS verdict
FROM declared FULL JOIN actual USING (work_item_id, chapter99)
