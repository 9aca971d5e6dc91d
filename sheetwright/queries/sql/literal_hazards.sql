SELECT sheet_id, row_no, column_name,
       unnest(list_filter([
           if(contains(clean, '\' || chr(10)) OR contains(clean, '\' || chr(13) || chr(10)), 'line_continuation', NULL),
           if(contains(clean, '$('), 'sqlcmd_variable', NULL),
           if(regexp_matches(clean, '\n[ \t]*[Gg][Oo][ \t]*\r?\n'), 'batch_separator', NULL),
           if(date_text[:4]::INT < 1753, 'date_out_of_range', NULL),
           if(date_text IS NOT NULL AND column_name NOT LIKE '%Date', 'date_in_text_column', NULL),
           if(date_text IS NULL AND clean <> '' AND column_name LIKE '%Date', 'text_in_date_column', NULL)
       ], lambda found: found IS NOT NULL)) AS hazard,
       clean AS cell_text
FROM sheet_cells
