WITH contents AS (
    SELECT sheet_id AS holder, htsnum, chapter99, countryoforigin, tarifftype, list(DISTINCT texts ORDER BY texts) AS variants
    FROM clean_rows
    WHERE htsnum <> ''
    GROUP BY ALL
), revisions AS (
    SELECT sheet_id, replaces_id FROM sheets WHERE replaces_id IN (SELECT sheet_id FROM sheets)
)
SELECT sheet_id, replaces_id, htsnum, chapter99, countryoforigin, tarifftype,
       CASE WHEN older.holder IS NULL THEN 'added' WHEN newer.holder IS NULL THEN 'removed' ELSE 'changed' END AS change_kind
FROM (SELECT * FROM revisions JOIN contents ON holder = sheet_id) AS newer
FULL JOIN (SELECT * FROM revisions JOIN contents ON holder = replaces_id) AS older
    USING (sheet_id, replaces_id, htsnum, chapter99, countryoforigin, tarifftype)
WHERE newer.variants IS DISTINCT FROM older.variants
