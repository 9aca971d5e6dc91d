SELECT clean AS htsnum, '0' || clean AS proposed_code, count(*) AS n_rows, count(DISTINCT sheet_id) AS n_sheets,
       EXISTS (SELECT 1 FROM tariff_rules WHERE tariff_rules.htsnum = '0' || clean) AS is_known
FROM sheet_cells
WHERE position = 1 AND kind = 'whole_number' AND cell.n > 0 AND length(clean) IN (5, 7, 9)
GROUP BY clean
