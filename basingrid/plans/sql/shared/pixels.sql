-- uses: tile_degrees
WITH centres AS (
    SELECT *, (gx + 0.5::DOUBLE) / 3600 AS longitude, (gy + 0.5::DOUBLE) / 3600 AS latitude,
           if(in_metres, 6378137 * radians(longitude), longitude) AS x,
           if(in_metres, 6378137 * ln(tan(pi() / 4 + radians(latitude) / 2)), latitude) AS y
    FROM tile_degrees,
         range((longitudes[1] * 3600)::BIGINT - 2, (longitudes[2] * 3600)::BIGINT + 2) AS xs(gx),
         range((latitudes[1] * 3600)::BIGINT - 2, (latitudes[2] * 3600)::BIGINT + 2) AS ys(gy)
)
SELECT huc, idx_0, idx_1, gx, gy,
       (floor((lat[2] - y) / ((lat[2] - lat[1]) / dims[1])) * dims[2]
        + floor((x - lon[1]) / ((lon[2] - lon[1]) / dims[2])))::INT AS local_pos
FROM centres WHERE lon[1] <= x AND x < lon[2] AND lat[1] < y AND y <= lat[2]
