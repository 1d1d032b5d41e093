SELECT huc, (sum(dims[1]) FILTER (idx_1 = 0))::BIGINT AS n_rows,
       (sum(dims[2]) FILTER (idx_0 = 0))::BIGINT AS n_cols
FROM terrain_tiles GROUP BY huc HAVING n_rows IS NOT NULL
