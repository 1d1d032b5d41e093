-- uses: pixels, cell_scores
SELECT huc, gx, gy, chance AS probability,
       (chance - min(chance) OVER basin)
           / nullif(max(chance) OVER basin - min(chance) OVER basin, 0) AS shade,
       if(shade = 1, 255, floor(256 * shade))::INT AS colour_index
FROM (FROM pixels QUALIFY (gx - min(gx) OVER (PARTITION BY huc)) % 4 = 0
                      AND (max(gy) OVER (PARTITION BY huc) - gy) % 4 = 0)
JOIN cell_scores USING (huc, idx_0, idx_1, local_pos)
WHERE level = 4 AND chance IS NOT NULL WINDOW basin AS (PARTITION BY huc)
