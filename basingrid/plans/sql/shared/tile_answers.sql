-- uses: requests, level_models, tile_scores
SELECT request_id,
       CASE WHEN m.level IS NULL THEN 'no_model' WHEN dims IS NULL THEN 'no_tile'
           ELSE 'scored' END AS status,
       dims, probability, prediction, n_flooded
FROM requests r
LEFT JOIN level_models m ON m.level = round_even(runoff, 0)
LEFT JOIN tile_scores s ON (s.huc, s.idx_0, s.idx_1) = (r.huc, r.idx_0, r.idx_1)
    AND s.level = m.level
WHERE kind = 'score'
