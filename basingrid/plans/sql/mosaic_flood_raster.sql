-- uses: placed_cells, cell_scores
SELECT huc, cell_row, list(chance ORDER BY cell_col) AS probability,
       count(*) FILTER (says_wet) AS n_flooded
FROM (SELECT huc, cell_row, unnest(range(width)) AS cell_col
      FROM (SELECT huc, unnest(range(max(cell_row) + 1)) AS cell_row, max(cell_col) + 1 AS width
            FROM placed_cells GROUP BY huc))
LEFT JOIN (SELECT huc, cell_row, cell_col, chance, says_wet
           FROM placed_cells JOIN cell_scores USING (huc, idx_0, idx_1, local_pos) WHERE level = 4)
USING (huc, cell_row, cell_col)
GROUP BY ALL
