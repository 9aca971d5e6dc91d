WITH counted AS (
    SELECT script_id, count(*) AS n,
           count(*) FILTER (list_transform(texts, lambda text: coalesce(text, '')) IN (SELECT texts FROM stored_rules)) AS found
    FROM file_tuples
    GROUP BY script_id
)
SELECT script_id, folder, file_name, coalesce(n, 0) AS n_tuples, coalesce(found, 0) AS n_found,
       CASE WHEN n IS NULL THEN 'empty' WHEN found = n THEN 'applied' WHEN found = 0 THEN 'not_applied' ELSE 'partial' END
           AS progress
FROM script_files LEFT JOIN counted USING (script_id)
WHERE regexp_full_match(file_name, 'batch_(0|[1-9][0-9]{0,17})\.sql')
