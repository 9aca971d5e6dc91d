WITH RECURSIVE uses AS (
    SELECT DISTINCT work_item_id, [htsnum, chapter99, countryoforigin, tarifftype] AS rule_key
    FROM clean_rows
    WHERE regexp_full_match(htsnum, '[0-9]+') AND list_min(rule_key) <> ''
), links AS MATERIALIZED (
    SELECT DISTINCT one.work_item_id, other.work_item_id AS linked FROM uses AS one JOIN uses AS other USING (rule_key)
), reach AS (
    SELECT DISTINCT work_item_id AS origin, work_item_id FROM sheet_rows
    UNION
    SELECT origin, linked FROM reach JOIN links USING (work_item_id)
)
SELECT origin AS work_item_id, min(work_item_id) AS group_id, count(*) AS group_size FROM reach GROUP BY origin
