SELECT sheet_id, row_no, work_item_id, row_tuple,
       count(*) OVER alike AS n_copies, count(DISTINCT raw_cells) OVER alike AS n_spellings
FROM clean_rows
WINDOW alike AS (PARTITION BY work_item_id, row_tuple)
QUALIFY row_number() OVER (alike ORDER BY sheet_id, row_no) = 1
