-- uses: cells
SELECT huc, idx_0, idx_1, local_pos,
       lon[1] + (local_pos % dims[2] + 0.5) * (lon[2] - lon[1]) / dims[2] AS x,
       lat[2] - (local_pos // dims[2] + 0.5) * (lat[2] - lat[1]) / dims[1] AS y,
       if(crs = 'EPSG:3857', degrees(x / 6378137), x) AS longitude,
       if(crs = 'EPSG:3857', degrees(atan(sinh(y / 6378137))), y) AS latitude, twi
FROM cells WHERE is_data
