-- uses: sites, cell_scores
WITH hits AS (
    SELECT order_id, huc, idx_0, idx_1,
           if(crs = 'EPSG:3857', 6378137 * radians(s.lon), s.lon) AS x,
           if(crs = 'EPSG:3857', 6378137 * ln(tan(pi() / 4 + radians(s.lat) / 2)), s.lat) AS y,
           (floor((t.lat[2] - y) / ((t.lat[2] - t.lat[1]) / dims[1])) * dims[2]
            + floor((x - t.lon[1]) / ((t.lon[2] - t.lon[1]) / dims[2])))::INT AS local_pos
    FROM sites s JOIN terrain_tiles t USING (huc)
    WHERE t.lon[1] <= x AND x < t.lon[2] AND t.lat[1] < y AND y <= t.lat[2]
)
SELECT order_id, huc,
       CASE WHEN local_pos IS NULL THEN 'no_tile' WHEN chance IS NULL THEN 'no_data'
           ELSE 'scored' END AS status,
       idx_0, idx_1, local_pos, chance AS probability, says_wet::INT AS prediction
FROM sites LEFT JOIN hits USING (order_id, huc)
LEFT JOIN (FROM cell_scores WHERE level = 4) USING (huc, idx_0, idx_1, local_pos)
WHERE huc IS NOT NULL
