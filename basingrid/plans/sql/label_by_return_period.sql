-- uses: cells
SELECT huc, idx_0, idx_1, local_pos,
       if(heatmap_pluvial::DOUBLE > 1 / 10, '1', '0') AS pluvial_10,
       if(heatmap_pluvial::DOUBLE > 1 / 100, '1', '0') AS pluvial_100,
       if(heatmap_fluvial::DOUBLE > 1 / 10, '1', '0') AS fluvial_10,
       if(heatmap_fluvial::DOUBLE > 1 / 100, '1', '0') AS fluvial_100
FROM cells WHERE is_data
