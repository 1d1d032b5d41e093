-- uses: block_cells
SELECT huc, cell_row, cell_col, cell_size, z, cover,
       rank() OVER (ORDER BY huc, cell_row, cell_col) AS id
FROM block_cells WHERE is_ground
