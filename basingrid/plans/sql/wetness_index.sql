-- uses: drained
SELECT huc, cell_row, cell_col, twi FROM drained
