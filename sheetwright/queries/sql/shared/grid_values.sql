SELECT *, if(row_no = 0, list_position(
       ['HTSNum', 'Chapter99', 'CountryofOrigin', 'StartEffDate', 'EndEffDate',
        'TariffType', 'TariffGroup', 'RequiredStatusCode', 'ValidationLevel', 'ExportDate'], t), NULL) AS column_position
FROM DESCRIBE_CELLS(grid_cells)
