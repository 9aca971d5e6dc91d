WITH RECURSIVE descent AS (
    SELECT sheet_id, sheet_id AS root_id, 0::BIGINT AS n_steps
    FROM sheets
    WHERE replaces_id IS NULL OR replaces_id NOT IN (SELECT sheet_id FROM sheets)
    UNION ALL
    SELECT sheets.sheet_id, root_id, n_steps + 1 FROM descent JOIN sheets ON sheets.replaces_id = descent.sheet_id
), in_force AS (
    SELECT root_id, first(sheet_id ORDER BY n_steps DESC, received_at DESC, sheet_id DESC) AS current_id
    FROM descent JOIN sheets USING (sheet_id)
    WHERE review = 'approved'
    GROUP BY root_id
)
SELECT sheet_id, root_id, n_steps, current_id FROM sheets LEFT JOIN descent USING (sheet_id) LEFT JOIN in_force USING (root_id)
