-- uses: placed_cells
WITH grids AS (
    SELECT huc, crs, max(cell_row) + 1 AS height, max(cell_col) + 1 AS width,
           max(lat[2]) AS north, min(lon[1]) AS west,
           avg((lat[2] - lat[1]) / dims[1]) AS dy, avg((lon[2] - lon[1]) / dims[2]) AS dx
    FROM placed_cells GROUP BY huc, crs
), tiles AS (
    SELECT *, [least(256, height - 256 * i), least(256, width - 256 * k)]::INT[] AS size
    FROM (SELECT DISTINCT huc, cell_row // 256 AS i, cell_col // 256 AS k FROM placed_cells)
    JOIN grids USING (huc)
), slots AS (
    SELECT *, i * 256 + p // size[2] AS cell_row, k * 256 + p % size[2] AS cell_col
    FROM (SELECT *, unnest(range(size[1] * size[2])) AS p FROM tiles)
)
SELECT huc, i::INT AS idx_0, k::INT AS idx_1, size AS dims,
       [north - (i * 256 + size[1]) * dy, north - i * 256 * dy] AS lat,
       [west + k * 256 * dx, west + (k * 256 + size[2]) * dx] AS lon, slots.crs,
       list(COLUMNS('twi|local$|heatmap|runoff') ORDER BY p)
FROM slots LEFT JOIN placed_cells USING (huc, cell_row, cell_col) GROUP BY ALL
