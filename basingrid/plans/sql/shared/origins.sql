SELECT t.huc, t.idx_0, t.idx_1,
       t.idx_0::BIGINT * o.dims[1] AS row0, t.idx_1::BIGINT * o.dims[2] AS col0,
       (sum(t.dims[1]) FILTER (t.idx_1 = 0) OVER (PARTITION BY t.huc))::BIGINT AS n_rows,
       (sum(t.dims[2]) FILTER (t.idx_0 = 0) OVER (PARTITION BY t.huc))::BIGINT AS n_cols
FROM terrain_tiles t JOIN terrain_tiles o ON o.huc = t.huc AND o.idx_0 = 0 AND o.idx_1 = 0
