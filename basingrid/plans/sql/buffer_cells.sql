-- uses: feature_grid
SELECT huc, cell_row, cell_col, pos FROM feature_grid WHERE is_buffer
