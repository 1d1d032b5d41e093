SELECT huc, 'rows' AS axis, list(idx_0 ORDER BY idx_0) AS choices, min(lat[1]) AS low,
       max(lat[2]) AS high, sum(dims[1])::BIGINT AS n_cells, arg_min(crs, idx_0) AS crs
FROM terrain_tiles WHERE idx_1 = 0 GROUP BY huc
UNION ALL
SELECT huc, 'columns', list(idx_1 ORDER BY idx_1), min(lon[1]),
       max(lon[2]), sum(dims[2])::BIGINT, arg_min(crs, idx_1)
FROM terrain_tiles WHERE idx_0 = 0 GROUP BY huc
