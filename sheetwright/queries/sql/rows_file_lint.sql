WITH files AS (
    SELECT file_id, count(*) AS n_lines, count(*) FILTER (is_tuple_line) AS n_tuple_lines,
           count(*) FILTER (is_tuple_line AND row_tuple IS NULL) AS n_broken,
           bool_or(regexp_matches(line, '^[ \t]*SELECT ')) AS has_header,
           list(contains(split_part(line, '(', 1), ',') ORDER BY line_no) FILTER (is_tuple_line) AS commas,
           last(starts_with(ltrim(line, E' \t,'), row_tuple || ');') ORDER BY line_no) FILTER (is_tuple_line) AS ends_well
    FROM line_tuples
    GROUP BY file_id
)
SELECT * EXCLUDE (commas, ends_well), coalesce(commas[1], false) AS first_has_comma,
       coalesce(len(list_filter(commas[2:], lambda has_comma: NOT has_comma)), 0) AS n_missing_commas,
       coalesce(ends_well, false) AS is_terminated
FROM files
