-- uses: block_cells, edges
WITH centres AS (
    SELECT *, degrees((west + (p % width + 0.5) * cell_size) / 6378137) AS lon,
           degrees(atan(sinh((north - (p // width + 0.5) * cell_size) / 6378137))) AS lat
    FROM block_cells
), crossed AS (
    SELECT huc, row_off, col_off, p, count(*) % 2 = 1 AS is_inside
    FROM centres JOIN edges USING (huc)
    WHERE s.y <= lat AND lat < n.y AND s.x + (lat - s.y) * (n.x - s.x) / (n.y - s.y) > lon
    GROUP BY ALL
)
SELECT huc, row_off, col_off, (count(*) FILTER (is_inside))::INT AS n_inside,
       list(if(is_inside AND is_ground, z::FLOAT, NULL) ORDER BY p) AS elevation
FROM centres LEFT JOIN crossed USING (huc, row_off, col_off, p) GROUP BY ALL
