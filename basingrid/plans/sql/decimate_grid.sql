-- uses: placed_cells
SELECT huc, cell_row // 4 AS small_row, cell_col // 4 AS small_col,
       ceil(n_rows / 4)::BIGINT AS small_rows, ceil(n_cols / 4)::BIGINT AS small_cols,
       small_row * small_cols + small_col AS pos, twi
FROM placed_cells WHERE cell_row % 4 = 0 AND cell_col % 4 = 0
