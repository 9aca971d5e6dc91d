WITH tested AS (
    SELECT sheet_id, work_item_id, list_max(texts) <> '' AS counts,
           counts AND clean_rows.countryoforigin <> work_items.countryoforigin AS other_country,
           counts AND clean_rows.tarifftype <> work_items.tarifftype AS other_type,
           counts AND NOT list_contains(headings, chapter99) AS other_heading
    FROM clean_rows
    LEFT JOIN work_items USING (work_item_id)
    LEFT JOIN (
        SELECT work_item_id, list(chapter99) AS headings FROM heading_criteria WHERE chapter99 IS NOT NULL GROUP BY ALL
    ) USING (work_item_id)
)
SELECT sheet_id, work_item_id, count(*) FILTER (counts) AS n_rows, count(*) FILTER (other_country) AS n_other_country,
       count(*) FILTER (other_type) AS n_other_type, count(*) FILTER (other_heading) AS n_other_heading,
       count(*) FILTER (other_country OR other_type OR other_heading) AS n_out_of_scope
FROM tested
GROUP BY ALL
