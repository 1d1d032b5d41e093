-- uses: ground, flow
SELECT a.huc, a.cell_row, a.cell_col, b.cell_row AS to_row, b.cell_col AS to_col, slope
FROM ground a LEFT JOIN flow USING (id) LEFT JOIN ground b ON b.id = other
