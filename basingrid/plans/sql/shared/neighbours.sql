-- uses: ground
SELECT a.id, b.id AS other, a.cell_size * sqrt(down * down + across * across) AS step,
       (a.z - b.z) / step AS slope
FROM (FROM ground, range(-1, 2) AS downs(down), range(-1, 2) AS acrosses(across)) a
JOIN ground b ON b.huc = a.huc AND b.cell_row = a.cell_row + down
    AND b.cell_col = a.cell_col + across
WHERE a.id <> b.id
