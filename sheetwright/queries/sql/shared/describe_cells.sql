WITH trimmed AS (
    SELECT *, '[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]' AS white,
           regexp_replace(cell.s, '^' || white || '+|' || white || '+$', '', 'g') AS t,
           regexp_extract(t, '^(\d{4})-(\d\d?)-(\d\d?| \d)(?:' || white || '+(\d\d?):(\d\d?):(\d\d?))?$',
                          ['y', 'mo', 'd', 'h', 'mi', 's']) AS dashed,
           regexp_extract(t, '^(\d\d?)/(\d\d?| \d)/(\d{4})(?:' || white || '+(\d\d?):(\d\d?))?()$',
                          ['mo', 'd', 'y', 'h', 'mi', 's']) AS slashed
    FROM $source
), dated AS (
    SELECT *,
           list_transform(CASE WHEN dashed.y <> '' THEN [dashed.y, dashed.mo, dashed.d, dashed.h, dashed.mi, dashed.s]
                               WHEN slashed.y <> '' THEN [slashed.y, slashed.mo, slashed.d, slashed.h, slashed.mi, '']
                          END, lambda part: ('0' || trim(coalesce(part, '')))::INT) AS p,
           CASE WHEN cell.ts IS NOT NULL THEN strftime(cell.ts, '%Y-%m-%d %H:%M:%S')
                WHEN p[1] >= 1 AND p[4] < 24 AND p[5] < 60 AND p[6] < 60
                     AND TRY_CAST(printf('%04d-%02d-%02d', p[1], p[2], p[3]) AS DATE) IS NOT NULL
                THEN printf('%04d-%02d-%02d %02d:%02d:%02d', p[1], p[2], p[3], p[4], p[5], p[6]) END AS date_text
    FROM trimmed
)
SELECT * EXCLUDE (white, dashed, slashed, p),
       CASE WHEN t = '' THEN 'blank_text'
            WHEN t IS NOT NULL THEN if(date_text IS NULL, 'text', 'date_text')
            WHEN isfinite(cell.n) AND cell.n = floor(cell.n) THEN 'whole_number'
            WHEN NOT isnan(cell.n) THEN 'other_number'
            WHEN cell.ts IS NOT NULL THEN 'timestamp'
            WHEN cell.b IS NOT NULL THEN 'boolean'
            ELSE 'missing' END AS kind,
       CASE kind WHEN 'whole_number' THEN if(cell.n = 0, '0', printf('%.0f', cell.n))
                 WHEN 'other_number' THEN cell.n::VARCHAR
                 WHEN 'boolean' THEN if(cell.b, 'True', 'False')
                 ELSE coalesce(date_text, t, '') END AS clean,
       if(date_text IS NULL, 'N''' || replace(clean, '''', '''''') || '''', 'CAST(N''' || clean || ''' AS DATETIME)') AS literal,
       kind || ':' || coalesce(cell.s, cell.ts::VARCHAR, clean) AS raw
FROM dated
