-- uses: tile_versions
WITH steps AS (
    SELECT *, lag(op, 1, 'delete') OVER (PARTITION BY huc, idx_0, idx_1 ORDER BY version) = 'put'
        AS existed
    FROM (SELECT huc, idx_0, idx_1, version, last(op ORDER BY change_id) AS op,
                 max(committed_at) AS committed_at FROM tile_versions GROUP BY ALL)
), versions AS (
    SELECT version, max(committed_at) AS committed_at,
           count(*) FILTER (op = 'put' AND NOT existed) AS n_inserted,
           count(*) FILTER (op = 'put' AND existed) AS n_replaced,
           count(*) FILTER (op = 'delete' AND existed) AS n_deleted,
           count(*) FILTER (op = 'delete' AND NOT existed) AS n_ignored
    FROM steps WHERE version > 0 GROUP BY version
)
SELECT *, (SELECT count(*) FROM terrain_tiles)
          + (sum(n_inserted - n_deleted) OVER (ORDER BY version))::BIGINT AS n_tiles
FROM versions
