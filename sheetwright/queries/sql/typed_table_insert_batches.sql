SELECT place // 500 AS batch_id, count(*) AS n_rows,
       'INSERT INTO [dbo].[orders] ('
       || '[o_orderkey], [o_custkey], [o_orderstatus], [o_totalprice], [o_orderdate], [o_orderpriority]'
       || E') VALUES \n ' || string_agg(row_tuple, E'\n,' ORDER BY place) || ';' AS statement
FROM (
    SELECT '(' || string_agg(literal, ', ' ORDER BY position) || ')' AS row_tuple,
           row_number() OVER (ORDER BY o_orderkey) - 1 AS place
    FROM order_cells
    GROUP BY o_orderkey
)
GROUP BY ALL
