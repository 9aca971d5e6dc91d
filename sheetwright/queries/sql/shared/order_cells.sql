WITH unpivoted AS (
    SELECT o_orderkey, position, {'s': s, 'n': n, 'ts': ts, 'b': NULL::BOOLEAN} AS cell
    FROM (
        SELECT o_orderkey, unnest(range(6)) AS position,
               unnest([o_orderkey::VARCHAR, o_custkey::VARCHAR, o_orderstatus, NULL, NULL, o_orderpriority]) AS s,
               unnest([NULL, NULL, NULL, o_totalprice, NULL, NULL]) AS n,
               unnest([NULL, NULL, NULL, NULL, o_orderdate, NULL]) AS ts
        FROM orders
    )
)
SELECT * FROM DESCRIBE_CELLS(unpivoted)
