WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY sheet_id) AS size
    FROM (SELECT DISTINCT sheet_id, row_tuple FROM clean_rows WHERE htsnum <> '')
)
SELECT one.sheet_id, other.sheet_id AS other_sheet_id, count(*) / (one.size + other.size - count(*)) AS similarity
FROM members AS one JOIN members AS other ON one.row_tuple = other.row_tuple AND one.sheet_id < other.sheet_id
GROUP BY one.sheet_id, other.sheet_id, one.size, other.size
HAVING 5 * count(*) >= 4 * (one.size + other.size - count(*))
