-- uses: drained
SELECT huc, cell_row, cell_col, accumulation, other IS NULL AS is_sink FROM drained
