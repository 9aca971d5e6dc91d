SELECT sheet_id, row_no, work_item_id, place // 712 AS batch_id, (place % 712 + 1)::INT AS place_in_batch
FROM (SELECT *, row_number() OVER (PARTITION BY work_item_id ORDER BY sheet_id, row_no) - 1 AS place FROM sheet_rows)
