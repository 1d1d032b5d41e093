SELECT huc, idx_0, idx_1, dims, lat, lon, crs = 'EPSG:3857' AS in_metres,
       [if(in_metres, degrees(x / 6378137), x) FOR x IN lon] AS longitudes,
       [if(in_metres, degrees(atan(sinh(y / 6378137))), y) FOR y IN lat] AS latitudes
FROM terrain_tiles
