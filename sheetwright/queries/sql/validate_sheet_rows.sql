SELECT sheet_id, row_no, column_name,
       CASE WHEN clean = '' THEN if(column_name = 'ExportDate', NULL, 'blank')
            WHEN column_name = 'HTSNum' THEN
                CASE WHEN contains(clean, '.') THEN 'dot' WHEN NOT regexp_full_match(clean, '[0-9]+') THEN 'not_digits' END
            WHEN date_text IS NULL THEN 'not_a_date'
            WHEN column_name = 'EndEffDate' AND clean <> '9999-12-31 23:59:59' THEN 'wrong_end' END AS reason,
       clean AS cell_text
FROM sheet_cells
WHERE column_name IN ('HTSNum', 'StartEffDate', 'EndEffDate', 'ExportDate') AND reason IS NOT NULL
