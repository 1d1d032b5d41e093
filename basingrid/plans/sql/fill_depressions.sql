-- uses: ground, neighbours
-- Levels spread inward from the outlets until none can be lowered.
WITH RECURSIVE water(id, level) USING KEY (id) AS (
    SELECT id, z FROM ground
    WHERE id NOT IN (SELECT id FROM neighbours GROUP BY id HAVING count(*) = 8)
    UNION ALL
    SELECT g.id, min(greatest(g.z, w.level))
    FROM water w JOIN neighbours n USING (id) JOIN ground g ON g.id = n.other
    LEFT JOIN recurring.water known ON known.id = g.id
    WHERE known.level IS NULL OR greatest(g.z, w.level) < known.level GROUP BY g.id
)
SELECT huc, cell_row, cell_col, level AS filled, level - z AS fill_depth FROM ground JOIN water
    USING (id)
