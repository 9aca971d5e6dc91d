WITH tuples AS (
    SELECT row_number() OVER (ORDER BY o_orderkey) AS row_id, string_agg(literal, ', ' ORDER BY position) AS literals
    FROM order_cells
    GROUP BY o_orderkey
), script AS (
    SELECT '[RowId], [o_orderkey], [o_custkey], [o_orderstatus], [o_totalprice], [o_orderdate], [o_orderpriority]' AS names,
           string_agg('(' || row_id || ', ' || literals || ')', E'\n\t\t,' ORDER BY row_id) AS body
    FROM tuples
)
SELECT generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
FROM (
    SELECT string_split(' SELECT ' || names || E' INTO [dbo].[orders] \n\t FROM (VALUES \n\t\t' || body
                        || E'\n) AS T(' || names || ');', chr(10)) AS lines
    FROM script
)
