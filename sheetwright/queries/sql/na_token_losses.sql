SELECT column_name, cell.s AS token, count(*) AS n_cells, count(DISTINCT sheet_id) AS n_sheets
FROM sheet_cells
WHERE cell.s IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
                 '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
GROUP BY ALL
