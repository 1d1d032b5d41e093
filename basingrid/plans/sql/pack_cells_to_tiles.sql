WITH placed AS (
    SELECT *, pos // n_cols AS cell_row, pos % n_cols AS cell_col,
           max(n_rows) OVER basin AS grid_rows, max(n_cols) OVER basin AS grid_cols
    FROM flash_cells WINDOW basin AS (PARTITION BY huc)
), newest AS (
    SELECT huc, cell_row, cell_col, true AS has_row,
           max(if(isfinite(COLUMNS('twi|local$')), COLUMNS('twi|local$'), NULL))
    FROM (FROM placed
          QUALIFY since_version = max(since_version) OVER (PARTITION BY huc, cell_row, cell_col))
    GROUP BY huc, cell_row, cell_col
), tiles AS (
    SELECT huc, (cell_row // 256)::INT AS idx_0, (cell_col // 256)::INT AS idx_1,
           [least(256, max(grid_rows) - 256 * idx_0),
            least(256, max(grid_cols) - 256 * idx_1)]::INT[] AS dims
    FROM placed GROUP BY huc, idx_0, idx_1
), slots AS (
    SELECT *, idx_0 * 256 + p // dims[2] AS cell_row, idx_1 * 256 + p % dims[2] AS cell_col
    FROM (SELECT *, unnest(range(dims[1] * dims[2])) AS p FROM tiles)
)
SELECT huc, idx_0, idx_1, dims, count(has_row) AS n_cells, list(COLUMNS('twi|local$') ORDER BY p)
FROM slots LEFT JOIN newest USING (huc, cell_row, cell_col) GROUP BY huc, idx_0, idx_1, dims
