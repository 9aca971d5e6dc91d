SELECT count(DISTINCT sheet_id) AS n_sheets, count(*) AS n_rows_read, count(DISTINCT raw_cells) AS n_rows_written,
       n_rows_read - n_rows_written AS n_duplicates, ceil(n_rows_written / 712)::BIGINT AS n_batches,
       n_rows_written - greatest(n_batches - 1, 0) * 712 AS last_batch_rows
FROM clean_rows
