-- uses: cells
SELECT huc, count(*) FILTER (is_data) AS n_cells,
       count(*) FILTER (heatmap_pluvial::DOUBLE > 1 / 10) AS n_flooded,
       n_flooded / nullif(n_cells, 0) AS flooded_share,
       avg(twi) FILTER (heatmap_pluvial::DOUBLE > 1 / 10) AS flooded_twi
FROM cells GROUP BY huc
