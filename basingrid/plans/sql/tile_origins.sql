-- uses: origins
SELECT huc, idx_0, idx_1, row0, col0, n_rows, n_cols
FROM terrain_tiles LEFT JOIN origins USING (huc, idx_0, idx_1)
