SELECT sheet_id, htsnum, chapter99, countryoforigin, tarifftype,
       count(*) AS n_rows, count(DISTINCT texts) AS n_variants, min(row_no) AS first_row_no,
       concat_ws(',',
           if(count(DISTINCT starteffdate) > 1, 'StartEffDate', NULL),
           if(count(DISTINCT endeffdate) > 1, 'EndEffDate', NULL),
           if(count(DISTINCT tariffgroup) > 1, 'TariffGroup', NULL),
           if(count(DISTINCT requiredstatuscode) > 1, 'RequiredStatusCode', NULL),
           if(count(DISTINCT validationlevel) > 1, 'ValidationLevel', NULL),
           if(count(DISTINCT exportdate) > 1, 'ExportDate', NULL)) AS differing_columns
FROM clean_rows
WHERE htsnum <> ''
GROUP BY ALL
HAVING n_variants > 1
