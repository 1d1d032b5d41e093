-- uses: cells, origins
SELECT *, row0 + local_pos // dims[2] AS cell_row, col0 + local_pos % dims[2] AS cell_col,
       cell_row * n_cols + cell_col AS pos
FROM cells JOIN origins USING (huc, idx_0, idx_1)
