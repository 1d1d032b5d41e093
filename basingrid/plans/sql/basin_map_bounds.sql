-- uses: tile_degrees
SELECT huc, min(longitudes[1]) AS west, max(longitudes[2]) AS east,
       min(latitudes[1]) AS south, max(latitudes[2]) AS north,
       (west + east) / 2 AS centre_lon, (south + north) / 2 AS centre_lat
FROM tile_degrees GROUP BY huc
