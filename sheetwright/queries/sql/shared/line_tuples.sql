SELECT *, list_transform(regexp_extract_all(row_tuple, 
           '(?:N''(?:[^'']|'''')*''|CAST\(N''(?:[^'']|'''')*'' AS DATETIME\)|NULL)'), lambda v: CASE
           WHEN v LIKE 'CAST%' THEN replace(v[8:-15], '''''', '''')
           WHEN v <> 'NULL' THEN replace(v[3:-2], '''''', '''') END) AS texts
FROM (
    SELECT *, regexp_matches(line, '^[ \t]*,?[ \t]*\(') AS is_tuple_line,
           nullif(regexp_extract(line, '^[ \t]*,?[ \t]*('
               || '\((?:N''(?:[^'']|'''')*''|CAST\(N''(?:[^'']|'''')*'' AS DATETIME\)|NULL)'
               || '(?:, *(?:N''(?:[^'']|'''')*''|CAST\(N''(?:[^'']|'''')*'' AS DATETIME\)|NULL)){9}\)' || ')', 1), '') AS row_tuple
    FROM rows_lines
)
