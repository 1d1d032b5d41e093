-- uses: placed_cells
SELECT huc, cell_row, list(twi::DOUBLE ORDER BY cell_col) AS twi
FROM placed_cells
WHERE huc IN (SELECT huc FROM placed_cells GROUP BY huc, n_rows, n_cols
              HAVING count(*) = n_rows * n_cols
                  AND bool_and(cell_row < n_rows AND cell_col < n_cols))
GROUP BY ALL
