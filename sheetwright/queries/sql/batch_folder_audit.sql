WITH files AS (
    SELECT folder, modified_at, coalesce(n, 0) AS n, last_tuple,
           if(regexp_full_match(file_name, 'batch_(0|[1-9][0-9]{0,17})\.sql'), TRY_CAST(file_name[7:-5] AS BIGINT), NULL) AS batch_no,
           '[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]' AS white,
           regexp_replace(content, '^' || white || '+|' || white || '+$', '', 'g') AS script
    FROM script_files
    LEFT JOIN (SELECT script_id, count(*) AS n, arg_max(row_tuple, tuple_no) AS last_tuple FROM file_tuples GROUP BY ALL)
        USING (script_id)
)
SELECT folder, count(batch_no) AS n_batches, count(*) - count(batch_no) AS n_other_files, sum(n)::BIGINT AS n_tuples,
       coalesce(max(batch_no) + 1 - count(batch_no), 0) AS n_missing,
       count(batch_no) FILTER (modified_at < first_time) AS n_stale, count(*) FILTER (n > 1000) AS n_over_limit,
       count(batch_no) FILTER (n = 0 OR NOT starts_with(script, 'INSERT INTO ') OR NOT ends_with(script, last_tuple || ';'))
           AS n_malformed
FROM (SELECT *, first(modified_at) OVER (PARTITION BY folder ORDER BY batch_no NULLS LAST) AS first_time FROM files)
GROUP BY folder
