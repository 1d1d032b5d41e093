-- uses: build_plan, stream_layers
WITH slots AS (
    SELECT * FROM (
        SELECT huc, max(row_off + height) AS n_rows, max(col_off + width) AS n_cols,
               min(cell_size) AS size,
               avg(west - col_off * cell_size) AS x0, avg(north + row_off * cell_size) AS y0
        FROM dem_blocks JOIN build_plan USING (huc) WHERE action IN ('build', 'rebuild')
        GROUP BY huc
    ), range(n_rows) AS grid_rows(cell_row), range(n_cols) AS grid_cols(cell_col)
)
SELECT huc, (cell_row // 256)::INT AS idx_0, (cell_col // 256)::INT AS idx_1,
       [count(DISTINCT cell_row), count(DISTINCT cell_col)]::INT[] AS dims,
       [min(y0 - (cell_row + 1) * size), max(y0 - cell_row * size)] AS lat,
       [min(x0 + cell_col * size), max(x0 + (cell_col + 1) * size)] AS lon, 'EPSG:3857' AS crs,
       list(COLUMNS('twi|^final|^distance')::FLOAT ORDER BY cell_row, cell_col)
FROM slots LEFT JOIN stream_layers USING (huc, cell_row, cell_col) GROUP BY huc, idx_0, idx_1
