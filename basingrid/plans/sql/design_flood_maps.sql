-- uses: designs, tile_scores
SELECT t.huc, t.idx_0, t.idx_1, return_period, depth, level, probability, n_flooded
FROM terrain_tiles t JOIN designs USING (huc)
LEFT JOIN tile_scores s ON (s.huc, s.idx_0, s.idx_1) = (t.huc, t.idx_0, t.idx_1)
    AND level = round_even(depth, 0)
WHERE return_period IN (10, 100)
