-- uses: feature_grid
SELECT * EXCLUDE (is_buffer) FROM feature_grid WHERE NOT is_buffer
