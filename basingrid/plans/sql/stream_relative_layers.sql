-- uses: stream_layers
SELECT huc, cell_row, cell_col, COLUMNS('^final|^distance') FROM stream_layers
