WITH unpivoted AS (
    SELECT sheet_id, row_no, work_item_id, saved_at, unnest(range(1, 11)) AS position,
       unnest(['HTSNum', 'Chapter99', 'CountryofOrigin', 'StartEffDate', 'EndEffDate',
        'TariffType', 'TariffGroup', 'RequiredStatusCode', 'ValidationLevel', 'ExportDate']) AS column_name,
       unnest([htsnum, chapter99, countryoforigin, starteffdate, endeffdate,
       tarifftype, tariffgroup, requiredstatuscode, validationlevel, exportdate]) AS cell
    FROM sheet_rows
)
SELECT * FROM DESCRIBE_CELLS(unpivoted)
