WITH RECURSIVE sized AS MATERIALIZED (
    SELECT work_item_id, sheet_id, row_no, strlen(row_tuple) AS size,
           row_number() OVER in_order AS place, sum(strlen(row_tuple)) OVER in_order AS total
    FROM clean_rows
    WINDOW in_order AS (PARTITION BY work_item_id ORDER BY sheet_id, row_no)
), starts AS (
    SELECT *, 0::BIGINT AS batch_id FROM sized WHERE place = 1
    UNION ALL
    SELECT later.*, starts.batch_id + 1
    FROM starts JOIN sized AS later USING (work_item_id)
    WHERE later.place > starts.place
      AND (later.place - starts.place >= 712 OR later.total - starts.total + starts.size > 122880)
    QUALIFY row_number() OVER (PARTITION BY later.work_item_id ORDER BY later.place) = 1
)
SELECT starts.work_item_id, batch_id, starts.sheet_id AS first_sheet_id, starts.row_no AS first_row_no,
       count(*) AS n_rows, sum(sized.size)::BIGINT AS n_bytes
FROM sized ASOF JOIN starts ON sized.work_item_id = starts.work_item_id AND sized.place >= starts.place
GROUP BY ALL
