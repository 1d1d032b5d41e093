-- uses: placed_cells
SELECT huc, cell_row, cell_col, n_rows, n_cols, pos, COLUMNS('twi|local$|heatmap|runoff')
FROM placed_cells
