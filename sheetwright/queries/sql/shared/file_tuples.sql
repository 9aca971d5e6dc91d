SELECT *, list_transform(regexp_extract_all(row_tuple, 
           '(?:N''(?:[^'']|'''')*''|CAST\(N''(?:[^'']|'''')*'' AS DATETIME\)|NULL)'), lambda v: CASE
           WHEN v LIKE 'CAST%' THEN replace(v[8:-15], '''''', '''')
           WHEN v <> 'NULL' THEN replace(v[3:-2], '''''', '''') END) AS texts
FROM (
    SELECT script_id, folder, batch_no, unnest(found) AS row_tuple, generate_subscripts(found, 1) AS tuple_no
    FROM (
        SELECT *, TRY_CAST(file_name[7:-5] AS BIGINT) AS batch_no, regexp_extract_all(content,
               '\((?:N''(?:[^'']|'''')*''|CAST\(N''(?:[^'']|'''')*'' AS DATETIME\)|NULL)'
               || '(?:, *(?:N''(?:[^'']|'''')*''|CAST\(N''(?:[^'']|'''')*'' AS DATETIME\)|NULL)){9}\)') AS found
        FROM script_files
        WHERE regexp_full_match(file_name, 'batch_(0|[1-9][0-9]{0,17})\.sql')
    )
)
