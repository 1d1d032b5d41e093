-- uses: requests, level_models
SELECT request_id, kind, runoff, huc, idx_0 AS tile_row, idx_1 AS tile_col,
       level, name AS model_name, version AS model_version
FROM requests LEFT JOIN level_models ON kind = 'score' AND level = round_even(runoff, 0)
