WITH periods AS (
    SELECT *, count(*) OVER (PARTITION BY htsnum, chapter99, countryoforigin, tarifftype) AS n_periods
    FROM (
        SELECT DISTINCT htsnum, chapter99, countryoforigin, tarifftype, original.starteffdate AS starts, original.endeffdate AS ends
        FROM stored_rules
        WHERE starts <= ends
    )
)
SELECT htsnum, chapter99, countryoforigin, tarifftype, n_periods, count(DISTINCT (one.starts, one.ends)) AS n_overlapping,
       strftime(min(greatest(one.starts, other.starts)), '%Y-%m-%d %H:%M:%S') AS first_overlap
FROM periods AS one JOIN periods AS other USING (htsnum, chapter99, countryoforigin, tarifftype, n_periods)
WHERE (one.starts, one.ends) <> (other.starts, other.ends) AND one.starts <= other.ends AND other.starts <= one.ends
GROUP BY ALL
